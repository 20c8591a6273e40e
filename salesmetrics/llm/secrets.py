"""Secrets in texts: known formats, and strings that look random to character Markov models.

Everything runs as Spark SQL expressions on the text column, so nothing is shuffled and no
Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, pattern and the fewest characters, in the pattern's group given last.
FORMATS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    ("access", r"AKIA[A-Z0-9]+", 20, 0),
    ("hex", r"[0-9a-f]{24,}", 24, 0),
)
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
STATES = len(ALPHABET) + 1
# How many transitions the plain frequencies of the characters count for.
PRIOR = 10
# A whole run of the alphabet's characters, not a part of a word with other letters.
CANDIDATE = r"(?<![\p{L}\p{N}+/_=-])[A-Za-z0-9+/_=-]{16,}+(?!\p{L})"
# A string with such a part overlaps a secret of a known format, so the models need not judge it.
KNOWN_PART = "[0-9a-f]{24}|AKIA[A-Z0-9]{16}"
SPAN_TYPE = "struct<start: int, order: int, end: int, kind: string>"
# Array elements gathered at once, and characters in a part of a text.
BLOCK, PART = 256, 1024


def with_secrets(documents: DataFrame, ratios: list[float], min_ratio: float = 12.0) -> DataFrame:
    """Adds ``secrets`` to ``documents``: the spans of secrets in ``text``, sorted by start, then kind.

    A span has ``start`` and ``end`` (code points, end exclusive) and ``kind``: ``assign``, a
    value assigned to a name such as password or token; ``access``, an access key id; ``hex``, a
    long hexadecimal number; ``random``, another string whose log-likelihood ratio between the
    models of random and ordinary strings, by ``train``, is at least ``min_ratio``. Null and
    empty texts have none. An existing column ``secrets`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(*(_spans(text, kind, order, pattern, lambda x, p=pattern, n=least, g=group: F.length(F.regexp_extract(x, p, g) if g else x) >= n) for order, (kind, pattern, least, group) in enumerate(FORMATS)))
    model = F.split(F.lit(",".join(f"{x:.2f}" for x in ratios)), ",").cast("array<double>")
    random = _spans(text, "random", len(FORMATS), CANDIDATE, lambda x: ~x.rlike(KNOWN_PART) & (log_ratio(x, model) >= min_ratio))
    spans = F.when(F.size("_random") == 0, F.array_sort("_known")).otherwise(_without_known_parts(F.array_sort(F.concat("_known", "_random"))))
    return documents.withColumns({"_known": known, "_random": random}).withColumn("secrets", spans).drop("_known", "_random")


def train(documents: DataFrame, training_documents: int = 2_000, training_words: int = 20_000) -> list[float]:
    """Log-likelihood ratios of every pair of characters between random and ordinary strings.

    The labelled samples are words of up to ``training_documents`` documents, at most
    ``training_words`` of them, whole numbers and paths made of them, as ordinary strings, and
    digests of the same words, in base64 and hexadecimal, as random ones. Words in a known
    format of secrets are left out. Entry ``a * STATES + b`` is for ``b`` after ``a``, numbered
    from 1 by ALPHABET; 0 stands for the start. Without documents all ratios are 0.
    """
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_documents)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_=-]{4,}"), 0)).alias("word")).where(f"length(word) <= 40 and not word rlike '{KNOWN_PART}'")
    words = words.distinct().orderBy(F.xxhash64("word"), "word").limit(training_words)
    digest = F.sha2(F.col("word").cast("binary"), 256)
    number = F.conv(F.substring(digest, 1, 15), 16, 10)
    path = F.concat_ws("/", "word", F.substring(number, 1, 4), F.concat_ws("-", "word", "word"))
    samples = words.select(F.posexplode(F.array("word", number, path, F.rtrim(F.base64(F.unhex(digest)), F.lit("=")), F.substring(digest, 1, 32))).alias("made", "string"))
    codes = samples.select((F.col("made") > 2).alias("random"), _codes(F.col("string")).alias("codes"))
    steps = codes.select("random", F.explode(F.arrays_zip(F.concat(F.array(F.lit(0)), "codes").alias("a"), F.col("codes").alias("b"))).alias("step"))
    counted = steps.where("step.b is not null").groupBy("random", "step.a", "step.b").count().collect()
    counts = {(r["random"], r["a"], r["b"]): r["count"] for r in counted}
    # Rare transitions follow how often the character occurs at all.
    after = {(k, a): sum(counts.get((k, a, b), 0) for b in range(STATES)) for k in (False, True) for a in range(STATES)}
    often = {(k, b): sum(counts.get((k, a, b), 0) for a in range(STATES)) for k in (False, True) for b in range(STATES)}
    share = {(k, b): (n + 0.5) / (sum(often[k, x] for x in range(STATES)) + 0.5 * STATES) for (k, b), n in often.items()}
    chance = lambda k, a, b: (counts.get((k, a, b), 0) + PRIOR * share[k, b]) / (after[k, a] + PRIOR)
    return [math.log(chance(True, a, b) / chance(False, a, b)) for a in range(STATES) for b in range(STATES)]


def log_ratio(string: Column, model: Column) -> Column:
    """How much likelier ``string`` is as a random string than as an ordinary one, in nats."""
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("total"))
    step = lambda state, code: F.struct(code.alias("last"), (state["total"] + F.get(model, state["last"] * STATES + code)).alias("total"))
    return F.aggregate(_codes(string), start, step, lambda state: state["total"])


def redacted(text: str = "text", spans: str = "secrets", mark: str = "[secret]") -> Column:
    """The text with every span, or spans that overlap, replaced by ``mark``."""
    ends = F.concat(spans, F.array(F.struct(F.length(text).alias("start"), F.lit(0).alias("order"), F.length(text).alias("end"), F.lit("").alias("kind"))))
    gap = lambda at, span: F.when(span["start"] >= at, F.struct(at.alias("start"), span["start"].alias("end")))
    gaps = _running(ends, lambda at, span: F.greatest(at, span["end"]), gap, "struct<start: int, end: int>")
    # Parts of few characters, since Spark counts characters from the start of a string.
    parts = F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{PART}}}"), 0)
    cut = lambda part, at, gap: F.get(part, at).substr(F.greatest(gap["start"] - at * PART, F.lit(0)) + 1, gap["end"] - F.greatest(gap["start"], at * PART))
    between = lambda part, gap: F.array_join(F.transform(F.sequence(_part(gap["start"]), _part(gap["end"])), lambda at: cut(part, at, gap)), "")
    whole = _let(parts, lambda part: F.array_join(F.transform(gaps, lambda gap: between(part, gap)), mark))
    return F.when(F.size(spans) > 0, whole).otherwise(F.col(text))


def _part(position: Column) -> Column:
    return F.floor(position / PART).cast("int")


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(items: Column, advance, result, result_type: str) -> Column:
    """The results other than null of ``result(at, item)``, where ``at`` begins at 0 and ``advance(at, item)`` follows it.

    Arrays are copied when they grow, so results are gathered by blocks to keep long ones cheap.
    """
    start = lambda of: F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{of}>").alias("done"))
    one = lambda state, item: F.struct(advance(state["at"], item).alias("at"), F.array_append(state["done"], result(state["at"], item)).alias("done"))

    def several(state: Column, block: Column) -> Column:
        first = F.struct(state["at"].alias("at"), F.array().cast(f"array<{result_type}>").alias("done"))
        return _let(F.aggregate(block, first, one), lambda x: F.struct(x["at"].alias("at"), F.array_append(state["done"], x["done"]).alias("done")))

    blocks = _let(items, lambda x: F.transform(F.sequence(F.lit(0), F.floor(F.size(x) / BLOCK).cast("int")), lambda i: F.slice(x, i * BLOCK + 1, BLOCK)))
    return F.array_compact(F.flatten(F.aggregate(blocks, start(f"array<{result_type}>"), several, lambda state: state["done"])))


def _without_known_parts(spans: Column) -> Column:
    """Sorted ``spans`` without the random ones that overlap one of a known format."""
    random = lambda span: span["kind"] == "random"
    reach = lambda at, span: F.when(random(span), at).otherwise(F.greatest(at, span["end"]))
    after = _running(spans, reach, lambda at, span: F.when(~random(span) | (span["start"] >= at), span), SPAN_TYPE)
    # Random spans never overlap each other, so one that reaches into the next span meets a known one.
    return _let(after, lambda x: F.filter(x, lambda span, i: ~random(span) | F.coalesce(F.get(x, i + 1)["start"] >= span["end"], F.lit(True))))


def _codes(string: Column) -> Column:
    return F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c))


def _spans(text: Column, kind: str, order: int, pattern: str, keep) -> Column:
    """Spans of the pattern's matches that ``keep`` accepts; each starts where the text before it ends."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("match"))
    begin = lambda at, part: at + F.length(part["before"])
    end = lambda at, part: begin(at, part) + F.coalesce(F.length(part["match"]), F.lit(0))

    def span(at: Column, part: Column) -> Column:
        found = F.struct(begin(at, part).alias("start"), F.lit(order).alias("order"), end(at, part).alias("end"), F.lit(kind).alias("kind"))
        return F.when(part["match"].isNotNull() & keep(part["match"]), found)

    return F.when(text.rlike(pattern), _running(parts, end, span, SPAN_TYPE)).otherwise(F.array().cast(f"array<{SPAN_TYPE}>"))
