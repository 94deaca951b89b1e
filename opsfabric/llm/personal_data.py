"""Personal data in texts: fixed patterns, and terms that give a person away.

Patterns find e-mail and IP addresses, payment cards and phone numbers.  A
term can reveal such an entity without being one, like the name that always
stands beside an address.  How much it reveals is measured over the corpus:
the pointwise mutual information of term and entity, as a share of the
information in the entity itself.  Terms above a threshold are removed from
the documents that hold the entity, and the entities are generalised to their
kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from opsfabric.llm.batches import map_text, text_chunks
from opsfabric.llm.storage import store
from opsfabric.operators.joins import bounded_broadcast
from opsfabric.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always starts with a whole run of digits, so other starts need no try.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")
# Characters on each side of an entity whose words count as standing beside it.
REACH = 80
Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def find_entities(text: str | None) -> list[Span]:
    """Spans (kind, start, end) of the patterns, by start and then kind."""
    text, found = text or "", []
    last, end, at = 0, 0, text.find("@")
    while at >= 0:
        # The address starts where the run of permitted characters before the @ does.
        before = max(last, end)
        start = before + len(text[before:at].rstrip(LOCAL_PART))
        if start < at and (match := DOMAIN.match(text, at)):
            end = match.end()
            found.append(("email", start, end))
        last = at + 1
        at = text.find("@", max(last, end))
    for match in ADDRESS.finditer(text):
        if all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append(("phone", *match.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_terms(text: str, terms: set[str], entities: list[Span]) -> list[Span]:
    """Spans of the words in ``terms``, outside the entities."""
    out, k = [], 0
    for match in WORD.finditer(text):
        while k < len(entities) and entities[k][2] <= match.start():
            k += 1
        if match[0].lower() in terms and (k == len(entities) or entities[k][1] >= match.end()):
            out.append(("term", *match.span()))
    return out


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with entities replaced by their kind in brackets and terms removed; overlapping spans become one."""
    out, end = [], 0
    for kind, start, stop in spans:
        if start >= end:
            out += [text[end:start], "" if kind == "term" else f"[{kind}]"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def revealing_terms(docs: DataFrame, text: str, key: str, share: float) -> DataFrame:
    """The terms to remove from each document: ``key`` and the array ``terms``.

    All counts are of distinct texts.  A term is revealing if its mutual
    information with the entity is at least ``share`` of the entity's own.
    Any text has rare words beside its entities, so the first text with a pair
    is taken off its count, and only what the others repeat is evidence.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in text_chunks(texts):
                rows = []
                for k, t in zip(keys[a:b], texts[a:b]):
                    for kind, start, end in find_entities(t):
                        near = t[max(0, start - REACH):start] + " " + t[end:end + REACH]
                        words = sorted({w.lower() for w in WORD.findall(near)})
                        whole = t[start:end].lower()
                        # Names in addresses are entities too: many people share one, so it has evidence where the address has none.
                        rows += [(k, entity, words) for entity in {whole, *(WORD.findall(whole.split("@")[0]) if kind == "email" else ())}]
                columns = list(zip(*rows)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                     pa.array(columns[2], pa.list_(pa.string()))], ["key", "entity", "words"])

    met = store(docs.select(docs[key].alias("key"), docs[text]).mapInArrow(run, "key long, entity string, words array<string>"), "entities")
    # With a single text nothing is left as evidence, so such entities and pairs need no further work.
    known = met.groupBy("entity").agg(F.count_distinct("key").alias("n_entity")).where("n_entity > 1")
    pairs = (met.join(known, "entity").select("entity", "n_entity", "key", F.explode("words").alias("term"))
             .groupBy("entity", "n_entity", "term").agg(F.count_distinct("key").alias("n_both")).where("n_both > 1"))
    pairs = store(pairs, "entity-terms")
    if pairs.isEmpty():
        return docs.sparkSession.createDataFrame([], f"{key} long, terms array<string>")
    words = docs.select(docs[key].alias("key"), F.explode(F.array_distinct(F.split(F.lower(docs[text]), r"[^\p{L}]+"))).alias("term"))
    # A sketch of the texts with a term has one size however many there are, so every task sends little for a common word.
    wanted = bounded_broadcast(pairs.select("term").distinct())
    frequency = words.join(wanted, "term", "left_semi").groupBy("term").agg(F.approx_count_distinct("key", 0.02).alias("n_term"))
    total = docs.agg(F.count_distinct(docs[key])).first()[0]
    information = F.log(F.greatest(F.lit(float(total)), F.col("n_entity") + 1) / F.col("n_entity"))
    mutual = F.log(total * (F.col("n_both") - 1) / (F.col("n_entity") * F.greatest("n_term", "n_both")))
    revealing = pairs.join(frequency, "term").where(mutual >= share * information).select("entity", "term")
    return (met.select("key", "entity").distinct().join(revealing, "entity")
            .groupBy(F.col("key").alias(key)).agg(F.collect_set("term").alias("terms")))


def find_personal_data(docs: DataFrame, text: str = "text", share: float = 0.8) -> DataFrame:
    """``docs`` with ``personal_spans`` (kind, start, end in characters) and ``clean_text`` for the text.

    Rows equal in text are treated alike; a null text has no spans and stays
    null.  Input columns named like the two new ones are replaced.
    """
    rest = [docs[c] for c in docs.columns if c not in (text, "personal_spans", "clean_text")]
    row = F.struct(*rest) if rest else F.struct(F.lit(1).alias("_"))
    keyed = docs.select(row.alias("row"), docs[text].alias("text"), F.xxhash64(docs[text]).alias("key"))
    terms = store(revealing_terms(keyed, "text", "key", share), "revealing-terms")
    joined = keyed.join(terms, "key", "left").select("row", F.struct("text", "terms").alias("source"))
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                         T.StructField("end", T.IntegerType())])
    schema = T.StructType([T.StructField("personal_spans", T.ArrayType(span)), T.StructField("clean_text", T.StringType())])

    def work(sources):
        spans, clean = [], []
        for source in sources:
            t = source["text"]
            found = find_entities(t)
            if source["terms"] and t:
                found = sorted(found + find_terms(t, set(source["terms"]), found), key=lambda s: (s[1], KINDS.index(s[0])))
            spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
            clean.append(redact(t, found) if found else t)
        return {"personal_spans": spans, "clean_text": clean}

    return map_text(joined, "source", schema, work, drop_text=True).select(
        *(["row.*"] if rest else []), "personal_spans", "clean_text")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the pattern spans, and all spans.

    Columns: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_sha256`` and ``spans``, where spans read ``kind:start:end`` by
    start and then kind, joined by commas.
    """
    found = find_personal_data(read_table(spark, folder, "documents", ["doc_id", "text"]))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.col("personal_spans")
    counts = [number(kind) for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter(spans, lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
                        listed(spans).alias("spans"))
