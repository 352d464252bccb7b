"""Find personal data and secrets: fixed forms first, then forms that their surroundings give away.

E-mail addresses, IP addresses, payment cards and phone numbers have fixed forms.
They seed a search for others (bootstrapping): each word with a digit or @ is an
instance, and its pattern is the two words before it with its own outline, less
punctuation outside quotes. Long keys with digits are seeds and secrets wherever
they stand. Spark
scores the graph of patterns and instances in rounds. A pattern is as good as the
instances found in it, and an instance as good as its best pattern. What stands in
a pattern of high confidence is reported too, though it has no fixed form itself.

Everything is DataFrame expressions; no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from taproom.workdirs import new_path

#: Forms by kind, written so that a failed match never rescans a run of characters.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Text that a form can't do without, to skip most texts quickly.
NEEDS = {"email": "@", "phone": "+"}

_BYTE = r"0*+(?:[1-9][0-9]?|1[0-9]{2}|2[0-4][0-9]|25[0-5])?"
_INSTANCE = r"(?<![^ \t\n\r])[^ \t\n\r0-9@]*+[0-9@][^ \t\n\r]*+"
_SECRET = r"^[^A-Za-z0-9]*+(?=[A-Za-z]*+[0-9])[A-Za-z0-9_-]{32,}+[^A-Za-z0-9]*+$"

#: Punctuation before an opening or after a closing quote, in an outline.
_UNQUOTED = r"""^[^x"'`]++(?=["'`])|(?<=["'`])[^x"'`]++$"""

ROUNDS = 3
CONFIDENT = 0.8
#: Distinct instances that a pattern needs before it is trusted.
SUPPORT = 3


#: Matches whose places are summed together. Each step of a sum copies what it has gathered, so blocks keep long texts fast.
BLOCK = 256


def _running(sizes: Column) -> Column:
    """The sum of all sizes before each one."""
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("before"))
    step = lambda seen, size: F.struct((seen["at"] + size).alias("at"), F.concat(seen["before"], F.array(seen["at"])).alias("before"))
    return F.aggregate(sizes, begin, step, lambda seen: seen["before"])


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, where the value is computed once, also if `use` needs it in every step of a loop."""
    return F.transform(F.array(value), use)[0]


def _places(sizes: Column) -> Column:
    """The sum of all sizes before each one, by blocks of BLOCK sizes."""
    count = F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / BLOCK).cast("int"))
    blocks = F.transform(count, lambda n: F.slice(sizes, n * BLOCK + 1, BLOCK))
    total = lambda block: F.aggregate(block, F.lit(0), lambda sum_, size: sum_ + size)
    return _with(blocks, lambda own: F.flatten(F.zip_with(
        own, _running(F.transform(own, total)), lambda block, start: F.transform(_running(block), lambda at: at + start))))


def find_spans(text: Column, form: str) -> Column:
    """All matches from left to right, in code points, each with the text since the one before."""
    found = F.arrays_zip(F.split(text, form, -1).alias("gap"), F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("value"))

    def span(one: Column, before: Column) -> Column:
        start = before + F.length(one["gap"])
        return F.struct(start.alias("start"), (start + F.length(one["value"])).alias("end"), one["value"].alias("value"), one["gap"].alias("gap"))

    size = lambda one: F.length(one["gap"]) + F.coalesce(F.length(one["value"]), F.lit(0))
    spans = _with(found, lambda own: F.zip_with(own, _with(F.transform(own, size), _places), span))
    return F.filter(spans, lambda s: s["value"].isNotNull())


def _holds(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def _fixed_forms(text: Column) -> Column:
    """Spans of all fixed forms, by kind as in FORMS and then by place."""
    found = []
    for kind, form in FORMS.items():
        spans = F.filter(find_spans(text, form), lambda s: _holds(kind, s["value"]))
        spans = F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
        likely = text.contains(NEEDS[kind]) if kind in NEEDS else text.rlike("[0-9]")
        found.append(F.when(likely, spans).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int>>")))
    return F.concat(*found)


def _instances(text: Column) -> Column:
    """Words with a digit or @, with their places and patterns."""

    def describe(span: Column) -> Column:
        before = F.rtrim(F.translate(F.right(span["gap"], F.lit(80)), "\n\t\r", "   "))
        before = F.when(before != "", F.lower(F.substring_index(before, " ", -2)))
        outline = F.regexp_replace(F.regexp_replace(span["value"], "[A-Za-z0-9]++", "x"), _UNQUOTED, "")
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), span["value"].alias("value"), F.concat(before, F.lit(" "), F.left(outline, F.lit(40))).alias("pattern"))

    return F.when(text.rlike("[0-9@]"), F.transform(find_spans(text, _INSTANCE), describe))


def confident_patterns(instances: DataFrame) -> DataFrame:
    """Patterns worth trusting, from rows of pattern, value and known (true for seeds).

    Confidence runs from seeds to their patterns, on to other instances of these, and
    so on for ROUNDS rounds. A pattern needs SUPPORT distinct instances.
    """
    graph = instances.groupBy("pattern", "value").agg(F.max("known").cast("double").alias("seed"))
    supported = graph.groupBy("pattern").count().where(F.col("count") >= SUPPORT).select("pattern")
    graph = graph.join(supported, "pattern").withColumn("score", F.col("seed"))
    graph.write.parquet(path := new_path(instances.sparkSession, "pattern-graph"))
    graph = instances.sparkSession.read.parquet(path)
    for _ in range(ROUNDS):
        patterns = graph.groupBy("pattern").agg(F.avg("score").alias("trust"))
        values = graph.join(patterns, "pattern").groupBy("value").agg(F.greatest(F.max("seed"), F.max("trust")).alias("score"))
        graph = graph.drop("score").join(values, "value")
    return graph.groupBy("pattern").agg(F.avg("score").alias("trust")).where(F.col("trust") >= CONFIDENT)


def _words(found: DataFrame) -> DataFrame:
    """One row for each word of `_instances`: touched, if a span of `fixed` overlaps it, and inside, if it holds one whole.

    Words and spans of a text are read in order, once from each end, so a text with many of both costs no more than their number.
    """
    word = lambda w: F.struct(w["start"].alias("start"), w["end"].alias("end"), w["value"].alias("value"), w["pattern"].alias("pattern"), F.lit(False).alias("span"))
    mark = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(None).cast("string").alias("value"), F.lit(None).cast("string").alias("pattern"), F.lit(True).alias("span"))
    words = F.transform("_instances", word)
    free = found.where((F.size("_instances") > 0) & (F.size("fixed") == 0)).select("_row", F.inline(words))
    mixed = found.where((F.size("_instances") > 0) & (F.size("fixed") > 0)).select("_row", F.inline(F.concat(words, F.transform("fixed", mark))))
    forward = Window.partitionBy("_row").orderBy("start", F.desc("span")).rowsBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy("_row").orderBy(F.desc("start"), F.desc("span")).rowsBetween(Window.unboundedPreceding, 0)
    span = lambda value: F.when(F.col("span"), F.col(value))
    touched = (F.max(span("end")).over(forward) > F.col("start")) | (F.min(span("start")).over(backward) < F.col("end"))
    inside = F.min(span("end")).over(backward) <= F.col("end")
    mixed = mixed.withColumn("touched", F.coalesce(touched, F.lit(False))).withColumn("inside", F.coalesce(inside, F.lit(False))).where("not span")
    return free.withColumn("touched", F.lit(False)).withColumn("inside", F.lit(False)).unionByName(mixed).drop("span")


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Personal data in each text: `fixed`, the spans of fixed forms, and `learned`, those that patterns reveal.

    Both are arrays of (kind, start, end) in code points, end not included; `fixed` is
    ordered by kind as in FORMS and then by place, `learned` has the kind `secret`,
    holds every long key with digits too, and never overlaps `fixed`. Null and empty texts have neither. The text is dropped,
    other columns and all rows stay, except columns that share a new column's name.
    """
    spark, own = docs.sparkSession, F.coalesce(F.col(f"`{text}`"), F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text.lower(), "fixed", "learned")]
    found = docs.select(*kept, F.monotonically_increasing_id().alias("_row"), _fixed_forms(own).alias("fixed"), _instances(own).alias("_instances"))
    found.write.parquet(path := new_path(spark, "personal-data"))
    found = spark.read.parquet(path)

    secret = F.col("value").rlike(_SECRET)
    words = _words(found).withColumn("secret", secret).withColumn("known", F.col("inside") | secret)
    patterns = confident_patterns(words.where("pattern is not null and (known or not touched)"))
    edge = lambda form: F.length(F.regexp_extract("value", form, 0))
    span = F.struct(F.lit("secret").alias("kind"), (F.col("start") + edge("^[^A-Za-z0-9]*+")).alias("start"), (F.col("end") - edge("[^A-Za-z0-9]*+$")).alias("end"))
    revealed = words.where("not touched and not secret and pattern is not null").join(patterns, "pattern", "left_semi")
    learned = words.where("not touched and secret").unionByName(revealed).groupBy("_row").agg(F.array_sort(F.collect_list(span)).alias("learned"))
    return found.drop("_instances").join(learned, "_row", "left").drop("_row").withColumn(
        "learned", F.coalesce("learned", F.array().cast("array<struct<kind:string,start:int,end:int>>")))
