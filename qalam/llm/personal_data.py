"""Personal data: fixed forms, and identifiers found by the words around them.

Email addresses, IP addresses, card numbers and phone numbers are recognised by
their form. These and other well-formed secrets are the seeds of a bootstrap:
the words in front of a seed make a pattern, a pattern is trusted as far as
what it leads to is known, and what trusted patterns lead to becomes known in
turn. Spark scores that graph of patterns and values over the whole corpus.
What trusted patterns lead to beyond the four fixed forms is marked as ``identifier``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalam.llm.frames import key_filter, stored, text_batches, with_possible_keys
from qalam.operators.corpus import spread
from qalam.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
IDENTIFIER = "identifier"

# A mailbox ends at the @, so each is looked for from its @ backwards. Runs of digits are entered at their start only.
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

WORD_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-"
VALUE = re.compile(r"[0-9][A-Za-z0-9_-]*")
# Further groups of digits, each after one blank, dot or hyphen, belong to a value that starts like 030 or DE89.
FIRST_GROUP = re.compile(r"[A-Za-z]{0,2}[0-9]+(?:-[0-9]+)*")
MORE_GROUPS = re.compile(r"(?:[\x20.][0-9]++(?:-[0-9]++)*+(?![A-Za-z0-9_-]))+")
SECRET = re.compile(r"(?=[0-9a-f]*[a-f])[0-9a-f]{32,}", re.IGNORECASE)
SHORTEST_VALUE = 6
CONTEXT_CHARS = 40
CONTEXT_WORDS = 3

LEAST_VALUES = 5
TRUST = 0.7
ROUNDS = 3

FOUND = (
    "id long, row long, base array<struct<kind:int,start:int,stop:int>>, "
    "marks array<struct<start:int,stop:int,pattern:string,value:long,known:boolean,based:boolean>>"
)


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything that has a fixed form, by kind and start."""
    spans, free = [], 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        before = text[free : match.start()]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        if local:
            spans.append((0, match.start() - local, match.end()))
        # No later mailbox reaches back over this @.
        free = match.end() if local else match.start() + 1
    for match in ADDRESS.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in match.group().split(".")):
            spans.append((1, *match.span()))
    for match in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", match.group())
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(NOT_DIGIT.sub("", match.group())) <= 15:
            spans.append((3, *match.span()))
    return spans


def context_marks(
    text: str, base: list[tuple[int, int, int]], shortest_value: int = SHORTEST_VALUE
) -> list[tuple[int, int, str, int, bool, bool]]:
    """Values, the words before them, a hash of the value, whether its form is known, and whether ``base`` has it.

    Values are the spans of ``base``, of overlapping ones the first, and between them words
    with a digit and at least ``shortest_value`` characters.
    """
    marks: list[tuple[int, int, str, int, bool, bool]] = []

    def mark(start: int, end: int, based: bool) -> None:
        words = text[max(0, start - CONTEXT_CHARS) : start].removesuffix("+").lower().split()
        value = int.from_bytes(hashlib.blake2b(text[start:end].encode(), digest_size=8).digest(), "big", signed=True)
        known = based or SECRET.fullmatch(text, start, end) is not None
        marks.append((start, end, " ".join(words[-CONTEXT_WORDS:]), value, known, based))

    free = 0
    for first, last in [*sorted((start, end) for _, start, end in base), (len(text), len(text))]:
        at = free
        while match := VALUE.search(text, at, max(first, at)):
            before = text[at : match.start()]
            start, end = match.start() - len(before) + len(before.rstrip(WORD_PART)), match.end()
            if FIRST_GROUP.fullmatch(text, start, end) and (more := MORE_GROUPS.match(text, end, first)):
                end = more.end()
            at = end
            if end - start >= shortest_value:
                mark(start, end, False)
        if free <= first < last:
            mark(first, last, True)
        free = max(free, last)
    return marks


def _find(batches: Iterator[pa.RecordBatch], shortest_value: int) -> Iterator[pa.RecordBatch]:
    base_type = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())]))
    mark_type = pa.list_(
        pa.struct(
            [
                *(("start", pa.int32()), ("stop", pa.int32()), ("pattern", pa.string())),
                *(("value", pa.int64()), ("known", pa.bool_()), ("based", pa.bool_())),
            ]
        )
    )
    names = [f.name for f in base_type.value_type], [f.name for f in mark_type.value_type]
    for batch in text_batches(batches):
        bases, marks = [], []
        for text in batch.column(2).to_pylist():
            base = base_spans(text or "")
            bases.append([dict(zip(names[0], x, strict=True)) for x in base])
            marks.append([dict(zip(names[1], x, strict=True)) for x in context_marks(text or "", base, shortest_value)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(bases, base_type), pa.array(marks, mark_type)],
            ["id", "row", "base", "marks"],
        )


def trusted_patterns(marks: DataFrame, least_values: int = LEAST_VALUES, least_trust: float = TRUST) -> DataFrame:
    """The ``pattern``s with ``least_values`` or more, mostly known values, after ``ROUNDS`` of scoring.

    A pattern's score is the mean of its values' scores, with one unknown value
    added; a value that no form gives away scores as high as the likeliest of
    its other patterns that are trusted already, so no pattern vouches for itself.
    Every value counts once for a pattern, however often it is repeated.
    """
    edges = marks.where("pattern != ''").groupBy("pattern", "value").agg(F.max("known").alias("known"))
    edges = stored(edges.withColumn("score", F.col("known").cast("double")), "personal-data-graph")
    for step in range(ROUNDS):
        patterns = edges.groupBy("pattern").agg(
            F.count("*").alias("n"), (F.sum("score") / (F.count("*") + 1)).alias("trust")
        )
        trusted = stored(patterns.where((F.col("n") >= least_values) & (F.col("trust") >= least_trust)), "personal-data-trusted")
        if step < ROUNDS - 1:
            reached = edges.where("not known").select("pattern", "value").join(trusted, "pattern")
            best = reached.groupBy("value").agg(F.max(F.struct("trust", "pattern")).alias("best"))
            others = reached.join(best, "value").where(F.col("pattern") != F.col("best.pattern"))
            values = best.join(others.groupBy("value").agg(F.max("trust").alias("second")), "value", "left")
            other = F.when(F.col("pattern") == F.col("best.pattern"), F.col("second")).otherwise(F.col("best.trust"))
            score = F.when(F.col("known"), 1.0).otherwise(F.coalesce(other, F.lit(0.0)))
            edges = edges.select("pattern", "value", "known").join(values, "value", "left").select(
                "pattern", "value", "known", score.alias("score")
            )
    return trusted.select("pattern")


def find_personal_data(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shortest_value: int = SHORTEST_VALUE,
    least_values: int = LEAST_VALUES,
    least_trust: float = TRUST,
) -> DataFrame:
    """``id``, ``row`` (a hash of the text) and ``spans`` for every row of ``docs``.

    ``spans`` holds (kind, start, stop) in code points, by kind and start; kinds
    are numbered as in ``KINDS``, and ``identifier`` comes after them. A null
    or empty text has none. Repeated rows each get their spans.

    Identifiers without a fixed form are found from ``shortest_value``
    characters on, since shorter ones are mostly years and amounts, and after
    words that precede at least ``least_values`` different values, since fewer
    say little about the words, and whose values are known to a share of ``least_trust``.
    Lower them to find more, at the price of false finds.
    """
    rows = spread(docs.select(F.col(id).cast("long").alias("id"), F.xxhash64(text).alias("row"), F.col(text).alias("text")))
    found = stored(rows.mapInArrow(lambda batches: _find(batches, shortest_value), FOUND), "personal-data")
    marks = found.select("id", "row", F.explode("marks").alias("mark")).select("id", "row", "mark.*")
    new = marks.where("not based").join(trusted_patterns(marks, least_values, least_trust), "pattern")
    new = new.groupBy("id", "row").agg(
        F.collect_set(F.struct(F.lit(len(KINDS)).alias("kind"), "start", "stop")).alias("more")
    )
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("row") == F.col("_row"))
    joined = found.join(new.withColumnsRenamed({"id": "_id", "row": "_row"}), same, "left")
    empty = F.expr("array()").cast("array<struct<kind:int,start:int,stop:int>>")
    return joined.select("id", "row", F.concat("base", F.array_sort(F.coalesce("more", empty))).alias("spans"))


def _mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    labels = [x.upper() for x in (*KINDS, IDENTIFIER)]
    for batch in text_batches(batches):
        place = batch.schema.get_field_index("text")
        texts = []
        for text, spans in zip(batch.column(place).to_pylist(), batch.column("_spans").to_pylist(), strict=True):
            parts, at = [], 0
            for start, end, kind in sorted((s["start"], s["stop"], s["kind"]) for s in spans):
                if start >= at:
                    parts += [text[at:start], f"[{labels[kind]}]"]
                at = max(at, end)
            texts.append("".join([*parts, text[at:]]) if spans else text)
        columns = {name: batch.column(name) for name in batch.schema.names if name != "_spans"}
        yield pa.RecordBatch.from_pydict(columns | {"text": pa.array(texts, pa.string())})


def redact(
    docs: DataFrame, shortest_value: int = SHORTEST_VALUE, least_values: int = LEAST_VALUES, least_trust: float = TRUST
) -> DataFrame:
    """``docs`` with everything that ``find_personal_data`` marks in ``text`` replaced by its kind, like ``[EMAIL]``.

    Only rows with something to replace are shuffled.
    """
    bounds = {"shortest_value": shortest_value, "least_values": least_values, "least_trust": least_trust}
    found = find_personal_data(docs, **bounds).where(F.size("spans") > 0)
    found = stored(found.select(F.col("row").alias("_row"), F.col("spans").alias("_spans")).dropDuplicates(["_row"]), "personal-data-spans")
    marked = with_possible_keys(docs, F.xxhash64("text"), key_filter(found, "_row"), "_marked")
    touched = marked.where("_marked").drop("_marked").withColumn("_row", F.xxhash64("text")).join(found, "_row", "left").drop("_row")
    none = F.expr("array()").cast("array<struct<kind:int,start:int,stop:int>>")
    touched = touched.withColumn("_spans", F.coalesce("_spans", none))
    return marked.where("not _marked").drop("_marked").unionByName(touched.mapInArrow(_mask, docs.schema))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, with the number of finds of each fixed form."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, (*KINDS, IDENTIFIER)))

    def listed(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ","
        )

    base = F.filter("spans", lambda s: s["kind"] < len(KINDS))
    kinds = F.col("spans.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)
    ]
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
