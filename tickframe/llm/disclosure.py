"""Personal data, and the terms that give it away.

Patterns find the protected entities: mail and network addresses, card and
phone numbers. Co-occurrence over the corpus then tells how much a term
reveals about an entity: its pointwise mutual information with the entity as a
share of the entity's own information. Terms above the threshold are treated
as personal data wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe._shipping import ship_by_value
from tickframe.llm.columns import unused
from tickframe.llm.memory import returns_memory
from tickframe.session import materialize

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")
SPANS = "array<struct<kind:string,start:int,end:int>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses from left to right; each ``@`` is looked at once, so long runs cost no more than their length."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def personal_data(text: str) -> list[tuple[str, int, int]]:
    """Spans by kind, then start. A match that fails its check is dropped and not tried again from another start."""
    spans = [("email", a, b) for a, b in emails(text)]
    if "." in text:
        for m in ADDRESS.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if len(m[0]) >= 13 and 13 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(d):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def _contexts(docs: DataFrame) -> DataFrame:
    """For each line with an entity: the entity, the line, and the line's other terms."""

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text in b.column("text"):
                text = text.as_py() or ""
                if not any(map(text.__contains__, "0123456789@")):
                    continue
                for line in text.split("\n"):
                    spans = personal_data(line)
                    if spans:
                        rest, last = [], 0
                        for _, a, z in sorted(spans, key=lambda s: s[1]):
                            rest.append(line[last:a])
                            last = max(last, z)
                        terms = sorted(set(TERM.findall(" ".join([*rest, line[last:]]).lower())))
                        where = xxhash.xxh3_64_intdigest(line) - (1 << 63)
                        rows += [(e, where, terms) for e in sorted({line[a:z] for _, a, z in spans})]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["entity", "line", "terms"])

    kinds = [pa.string(), pa.int64(), pa.list_(pa.string())]
    return docs.select(F.col("text").cast("string")).mapInArrow(run, "entity string, line long, terms array<string>")


def _line_terms(docs: DataFrame) -> DataFrame:
    """doc_id, line and term of all documents, each term once a line."""
    lines = docs.select(F.col("doc_id").cast("long"), F.explode(F.split("text", "\n", -1)).alias("line"))
    terms = F.array_distinct(F.split(F.lower("line"), r"[^\p{L}]+"))
    return lines.select("doc_id", F.xxhash64("line").alias("line"), F.explode(terms).alias("term"))


def revealing_terms(docs: DataFrame, disclosure: float = 0.9, least_contexts: int = 3) -> DataFrame | None:
    """Terms that disclose at least this share of an entity's information; none if no term comes near.

    Lines count once however often they occur. Lines that are near copies of
    each other share most of their terms, and an entity's number of contexts
    is discounted by how often its terms repeat, so copied passages do not make
    all their words look tied to the entity. How many of the entity's lines lack
    a term does not matter.
    """
    lines = materialize(_contexts(docs).dropDuplicates(["entity", "line"]), "contexts")
    together = lines.select("entity", F.explode("terms").alias("term")).groupBy("entity", "term").agg(F.count("*").alias("both"))
    spread = together.groupBy("entity").agg((F.count("*") / F.sum("both")).alias("fresh"))
    entities = lines.groupBy("entity").agg(F.count("*").alias("own")).where(F.col("own") >= least_contexts).join(
        spread, "entity").where(F.col("own") * F.col("fresh") >= 0.6 * least_contexts)
    total = docs.agg(F.sum(F.size(F.split("text", "\n", -1)))).first()[0]

    def share(lines: str) -> Column:
        return 1 + F.log2(F.col("both") / F.greatest(lines, "both")) / -F.log2(F.col("own") / F.lit(float((total or 0) + 1)))

    # A term stands in at least as many lines as it does beside entities, which rules out most terms before all lines are read.
    beside = lines.select("line", F.explode("terms").alias("term")).groupBy("term").agg(F.count_distinct("line").alias("beside"))
    tied = together.where(F.col("both") >= least_contexts).join(entities, "entity").join(beside, "term")
    tied = materialize(tied.where(share("beside") >= disclosure), "tied-terms")
    if tied.isEmpty():
        return None
    everywhere = _line_terms(docs).join(tied.select("term").distinct(), "term").groupBy("term").agg(
        F.count_distinct("line").alias("lines"))
    return materialize(tied.join(everywhere, "term").where(share("lines") >= disclosure).select("term").distinct(), "revealing")


def _with_terms(docs: DataFrame, disclosure: float, least_contexts: int) -> tuple[DataFrame, str]:
    """The documents with the revealing terms that each holds, and the name of that column."""
    terms, name = revealing_terms(docs, disclosure, least_contexts), unused(docs, "revealing")
    if terms is None:
        return docs.withColumn(name, F.lit(None).cast("array<string>")), name
    held = _line_terms(docs.where("doc_id is not null")).join(terms, "term").groupBy("doc_id").agg(F.collect_set("term").alias(name))
    return docs.join(materialize(held, "revealing-by-document"), "doc_id", "left").select(*docs.columns, name), name


def all_spans(text: str, revealing: list[str] | None) -> list[tuple[str, int, int]]:
    """Personal data of a text, then the revealing terms outside it."""
    spans = personal_data(text)
    if revealing:
        told, covered = set(revealing), [s[1:] for s in spans]
        spans += [("term", *m.span()) for m in TERM.finditer(text) if m[0].lower() in told
                  and not any(a < m.end() and m.start() < z for a, z in covered)]
    return spans


def find(docs: DataFrame, disclosure: float = 0.9, least_contexts: int = 3) -> DataFrame:
    """Add the column ``spans`` to every row: kind, start and end in characters, by kind and start.

    Kinds are email, ip, card, phone, and term for what the corpus shows to
    reveal one of them. ``docs`` needs doc_id and text; a column named spans is
    replaced. A null text has no spans. Rows without a doc_id are searched for
    the patterns only.
    """
    given, told = _with_terms(docs.drop("spans"), disclosure, least_contexts)
    names = [c for c in given.columns if c != told]

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for b in (part for whole in batches for part in slices(whole)):
            found = [[{"kind": k, "start": a, "end": z} for k, a, z in all_spans(text.as_py() or "", revealing.as_py())]
                     for text, revealing in zip(b.column("text"), b.column(told), strict=True)]
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in names), pa.array(found, kind)], [*names, "spans"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.select(*names).schema.fields)
    return given.mapInArrow(run, f"{columns}, spans {SPANS}")


def slices(batch: pa.RecordBatch, rows: int = 512) -> Iterator[pa.RecordBatch]:
    """A batch in parts, so that no more than a few texts are held at once."""
    return (batch.slice(at, rows) for at in range(0, len(batch), rows))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def generalised(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind; where spans overlap, the first one's kind stands for all."""
    out, last = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= last:
            out += [text[last:start], f"[{kind}]"]
        last = max(last, end)
    return "".join([*out, text[last:]])


def sanitise(docs: DataFrame, disclosure: float = 0.9, least_contexts: int = 3) -> DataFrame:
    """The same rows and columns, with every span of the text generalised to its kind, as in ``[email]``.

    A null text stays null.
    """
    given, told = _with_terms(docs, disclosure, least_contexts)
    names = docs.columns

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (part for whole in batches for part in slices(whole)):
            texts = b.column("text").to_pylist()
            for k, revealing in enumerate(b.column(told).to_pylist()):
                spans = all_spans(texts[k], revealing) if texts[k] else []
                if spans:
                    texts[k] = generalised(texts[k], spans)
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else b.column(c) for c in names], names)

    return given.mapInArrow(run, docs.schema)


ship_by_value(__name__)
