"""Benchmark decontamination by template canonicalisation.

Numbers, units and names become typed placeholders, so a question with other figures or
people keeps its template. A window of words matches in either of two ways: by its
template, when its slots also repeat in the same places ("A gave B ... to A" doesn't match
"A gave B ... to C"), or by its plain words. The plain words find copies in another case,
where names can't be told, and windows that are mostly placeholders. Documents with a part
of a window in them are found first; then all of their windows are compared.

A document is contaminated by an item when at least ``COVERAGE`` of the item's windows
occur in it, or of those that have a template. An item shorter than a window is one window
of its own length, matched by its plain words only, as so few words fit many texts once
their names are open. Below ``FEWEST_WORDS`` words an item says too little to be recognised
within a text ("Paris") and matches nothing. Punctuation and white space don't count, nor does case, except that names
are told by their capitals: a copy with other names in lower case keeps only the windows
without names. Null, empty and wordless texts match nothing. Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.llm.tables import Workspace, broadcast_if_small, without

WINDOW = 8
# Documents are probed at every second word for all but one word of a window, so wherever a
# window stands, one probe lies within it.
STRIDE = 2
PROBE = WINDOW - STRIDE + 1
COVERAGE = 0.3
FEWEST_WORDS = 3
# A window has a template if at most half of its words are placeholders; one with more says
# too little about its text and is matched by its plain words only.
SLOT_SHARE = 0.5

# Single letters of a private range mark placeholders, so no text contains them.
NAME, NUMBER, UNIT, AFTER_SLOTS = "\ue000", "\ue001", "\ue002", "\ue003"
UNITS = (
    "mm|cm|m|km|inches|inch|feet|foot|ft|miles|mile|mg|g|kg|tons|ounces|pounds|lb|ml|l|litres|liters|"
    "seconds|minutes|hours|days|weeks|months|years|dollars|cents|euros|percent|degrees|mph|kmh|watts|volts"
)


# Words that open sentences and aren't names.
OPENERS = (
    "The|An|In|On|At|Of|To|For|From|With|By|If|How|What|When|Where|Which|Who|Why|And|But|Or|So|"
    "Then|There|This|That|These|Those|It|Is|Are|Was|Were|Do|Does|Did|After|Before|Each|Every|All"
)


def marked_text(text: Column) -> Column:
    """The words of a text, with single spaces between them; a placeholder stands before
    each name, number and unit."""
    # A capitalised word counts as a name, also where a sentence starts.
    name = rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!(?:{OPENERS})(?!\p{{L}}))(\p{{Lu}}\p{{Ll}}+)"
    out = F.regexp_replace(text, name, NAME + "$1")
    out = F.regexp_replace(out, r"(?<=\d)[.,](?=\d)", "")
    out = F.lower(F.regexp_replace(out, r"(\d+)", NUMBER + "$1"))
    out = F.regexp_replace(out, rf"({NUMBER}\d+) ?({UNITS})\b", "$1 " + UNIT + "$2")
    return F.trim(F.regexp_replace(out, rf"[^\p{{L}}\p{{N}}{NAME}{NUMBER}{UNIT}]+", " "))


def _hashed(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _word_lists(table: DataFrame) -> DataFrame:
    """The texts with words as three arrays beside the other columns: ``marked`` words with
    their placeholders, and hashes of ``template`` words, only the placeholder in a slot, and
    of ``plain`` words."""
    others = [c for c in table.columns if c != "text"]
    plain = F.col("all")
    for slot in (NAME, NUMBER, UNIT):
        plain = F.replace(plain, F.lit(slot), F.lit(""))
    # Asked of the text itself: a condition on its marked words would have them made twice.
    worded = table.where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    return worded.select(*others, marked_text(F.col("text")).alias("all")).select(
        *others,
        F.split("all", " ").alias("marked"),
        _hashed(F.split(F.regexp_replace("all", f"([{NAME}{NUMBER}{UNIT}])[^ ]*", "$1"), " ")).alias("template"),
        _hashed(F.split(plain, " ")).alias("plain"),
    )


def _starts(length: int, stride: int = 1) -> Column:
    """Start positions of the full windows of a text; none if it is shorter."""
    last = F.size("plain") - length + 1
    return F.when(last >= 1, F.sequence(F.lit(1), last, F.lit(stride))).otherwise(F.array().cast("array<int>"))


def _probes(length: int, words: str, stride: int = 1) -> Column:
    """Hashes of a text's windows of ``template`` or ``plain`` words."""
    return F.transform(_starts(length, stride), lambda i: F.xxhash64(F.slice(words, i, length)))


def _slotted(at: Column, length: int) -> Column:
    """Hash of a window's template and of which of its slots hold equal values; null if
    the window has no template."""
    slots = F.filter(F.slice("marked", at, length), lambda w: (w >= NAME) & (w < AFTER_SLOTS))
    pattern = F.transform(slots, lambda v: F.array_position(slots, v))
    return F.when(F.size(slots) <= length * SLOT_SHARE, F.xxhash64(F.slice("template", at, length), pattern))


def _windows(length: int) -> Column:
    """All windows of a text as ``(plain, slotted)`` hashes; short ones have no template."""
    none = F.lit(None).cast("long")
    return F.transform(
        _starts(length),
        lambda at: F.struct(
            F.xxhash64(F.slice("plain", at, length)).alias("plain"),
            (_slotted(at, length) if length == WINDOW else none).alias("slotted"),
        ),
    )


def contaminated(space: Workspace, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows ``doc_id, content, item_id, coverage``: the share of an item's windows that
    occur in a document, for pairs with at least ``COVERAGE``; ``content`` is the hash of
    the document's text. Items that repeat an id count as one item with all windows."""
    items = space.save(
        _word_lists(benchmark.select("item_id", "text")).where(F.size("plain") >= FEWEST_WORDS), "items"
    )
    short = sorted(
        r[0] for r in items.select(F.size("plain")).where(F.size("plain") < WINDOW).distinct().collect()
    )
    size = F.size("plain")

    def of_own_length(hashes, long: Column) -> Column:
        out = long
        for n in short:
            out = F.when(size == n, hashes(n)).otherwise(out)
        return out

    whole = F.concat(_probes(PROBE, "plain"), _probes(PROBE, "template"))
    probes = space.save(
        items.select(F.explode(of_own_length(lambda n: _probes(n, "plain"), whole)).alias("hash")).distinct(), "probes"
    )
    content = F.xxhash64("text").alias("content")
    hashes = _word_lists(docs.select("doc_id", content, "text")).select(
        "doc_id", "content",
        F.explode(F.concat(
            _probes(PROBE, "plain", STRIDE), _probes(PROBE, "template", STRIDE), *[_probes(n, "plain") for n in short]
        )).alias("hash"),
    )
    found = space.save(
        hashes.join(broadcast_if_small(probes), "hash", "left_semi").select("doc_id", "content").distinct(),
        "found",
    )
    # An item's window is known by its plain words, and found by these or by its template.
    wanted = space.save(
        items.select("item_id", F.explode(of_own_length(_windows, _windows(WINDOW))).alias("w"))
        .select("item_id", F.col("w.plain").alias("window"), "w.slotted").distinct(),
        "wanted",
    )
    templated = F.col("slotted").isNotNull()
    keys = space.save(
        wanted.select("item_id", "window", templated.alias("templated"), F.explode(F.array("window", "slotted")).alias("hash"))
        .where("hash is not null").distinct(),
        "keys",
    )
    # A window has one row in ``keys`` for its plain words.
    sizes = keys.where("hash = window").groupBy("item_id").agg(
        F.count_distinct("window").alias("windows"),
        F.count_distinct(F.when(F.col("templated"), F.col("window"))).alias("templates"),
    )
    suspects = broadcast_if_small(found.toDF("id", "hash"))
    suspected = docs.select("doc_id", "text").join(
        suspects, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("hash"))
    ).select("doc_id", F.col("hash").alias("content"), "text")
    matched = (
        _word_lists(suspected)
        .select("doc_id", "content", F.explode(F.concat(*[_windows(n) for n in [*short, WINDOW]])).alias("w"))
        .select("doc_id", "content", F.explode(F.array("w.plain", "w.slotted")).alias("hash"))
        .join(broadcast_if_small(keys), "hash")
        .select("doc_id", "content", "item_id", "window", "templated").distinct()
        .groupBy("doc_id", "content", "item_id")
        .agg(
            F.count_distinct("window").alias("n"),
            F.count_distinct(F.when(F.col("templated"), F.col("window"))).alias("n_templates"),
        )
    )
    coverage = F.greatest(F.col("n") / F.col("windows"), F.try_divide("n_templates", "templates"))
    return (
        matched.join(sizes, "item_id")
        .select("doc_id", "content", "item_id", coverage.alias("coverage"))
        .where(F.col("coverage") >= COVERAGE)
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document with benchmark items in it, with the items and their coverage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return contaminated(Workspace(spark, "decontamination"), docs, benchmark).drop("content")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without any benchmark item, with their columns."""
    space = Workspace(spark, "decontamination")
    found = contaminated(space, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without(docs, space.save(found.select("doc_id", "content").distinct(), "dropped"))
