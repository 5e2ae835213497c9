"""Personal data in texts: fixed shapes, and more found by their context.

E-mail and IP addresses, card and phone numbers have shapes of their own. Those
found are the first known identifiers. From there on, generations follow:

1. The two words before an identifier are a pattern. Patterns with several known
   identifiers are looked up in all texts, with everything that follows them.
2. A pattern is trusted if most of what follows it is known. Belief in what else
   follows it is the pattern's share of known identifiers.
3. What is believed is looked up in all texts. A word at home in many other places
   is no identifier; the others are known from now on, and what stands before them
   may be a new pattern.

Words and patterns are compared as hashes, in lower case and without punctuation
around them. A number written in groups is one word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from orderlens.llm.shingle_join import stored
from orderlens.llm.words import combine, small_batches
from orderlens.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
#: A pattern needs so many different known identifiers, and this share of them.
SEEDS, CONFIDENCE = 5, 0.8
#: An identifier follows trusted patterns in at least this share of its places.
SPECIFIC = 0.2
GENERATIONS = 3
#: Up to about so many hashes (8 MB) are looked up in one pass over the texts.
KEYS_PER_PASS = 1_000_000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: No match starts inside a run of digits: it would have started with the run.
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_GROUP = r"[+(]*[0-9][0-9()./+-]*"
#: A word, or a number in groups.
_UNIT = rf"{_GROUP}(?:[ \t]{_GROUP})*[,;:!?\"'\]]*(?!\S)|\S+"
_UNITS, _UNITS_OF_BYTES = re.compile(_UNIT, re.ASCII), re.compile(_UNIT.encode())
_NUMBER_IN_GROUPS = re.compile(rb"[0-9][0-9()./+-]*[ \t][+(]*[0-9]")
_EDGES = ".,;:!?()[]<>\"'"
_EDGES_AS_BYTES = _EDGES.encode()
_SPANS = "array<struct<kind:int,start:int,end:int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, @ and dotted domain, in linear time."""
    free = 0
    at = text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
                for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def base_spans(text: str | None) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all fixed shapes, by kind and place. Kinds are
    numbered as in ``KINDS``; a match with wrong digits is passed over."""
    text = text or ""
    found = [(0, a, b) for a, b in _emails(text)]
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, *m.span()))
    return found


class _Hashes(dict):
    """The hash of each word met so far. Kept for one batch of texts."""

    def __missing__(self, unit: bytes) -> int:
        self[unit] = found = xxh3_64_intdigest(unit.strip(_EDGES_AS_BYTES))
        return found


def _places(text: str | None, known: _Hashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every pair of words and of the word after it."""
    lower = (text or "").encode().lower()
    units = _UNITS_OF_BYTES.findall(lower) if _NUMBER_IN_GROUPS.search(lower) else lower.split()
    hashes = np.fromiter(map(known.__getitem__, units), np.uint64, len(units))
    return combine([hashes[:-2], hashes[1:-1]]), hashes[2:]


def _within(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(values), bool)
    return keys.take(np.searchsorted(keys, values), mode="clip") == values


def _seeds(docs: DataFrame) -> DataFrame:
    """(pattern, instance, kind) of all fixed shapes with two words before them."""

    def search(batches):
        for batch in small_batches(batches, 0):
            found, hashes = set(), _Hashes()
            for text in batch.column(0).to_pylist():
                spans = base_spans(text)
                if spans:
                    starts = [m.start() for m in _UNITS.finditer(text)]
                    patterns, instances = _places(text, hashes)
                    for kind, start, _ in spans:
                        at = int(np.searchsorted(starts, start, "right")) - 3
                        if at >= 0:
                            found.add((int(patterns[at]), int(instances[at]), kind))
            yield _rows(found, ["pattern", "instance"]).append_column(
                "kind", pa.array([k for *_, k in found], pa.int32()))

    return docs.select("text").mapInArrow(search, "pattern bigint, instance bigint, kind int").distinct()


def _rows(found: set[tuple], names: list[str]) -> pa.RecordBatch:
    """The first columns of ``found``, unsigned hashes, as signed numbers."""
    return pa.RecordBatch.from_arrays(
        [pa.array(np.array([row[i] for row in found], np.uint64).view(np.int64))
         for i in range(len(names))], names)


def _passes(keys: DataFrame) -> Iterator[pd.DataFrame]:
    """``keys`` in parts that fit into every task, by the hash in the first column."""
    parts = keys.count() // KEYS_PER_PASS + 1
    for part in range(parts):
        rows = keys.filter(F.pmod(F.col(keys.columns[0]), F.lit(parts)) == part).toPandas()
        yield rows.sort_values(keys.columns[0], key=lambda k: k.to_numpy(np.int64).view(np.uint64))


def _look_up(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """All (pattern, instance) in the texts whose pattern, or instance, is in ``keys``.

    ``keys`` has that column and ``most``: a key with more different partners than
    that is of no use, so a task stops collecting them there and the key is left out.
    """
    key = keys.columns[0]
    names = ["pattern", "instance"]
    column = names.index(key)
    found = []
    for part in _passes(keys):
        sent = docs.sparkSession.sparkContext.broadcast(
            (part[key].to_numpy(np.int64).view(np.uint64), part["most"].tolist()))

        def search(batches, sent=sent):
            wanted, most = sent.value
            partners = defaultdict(set)
            for batch in small_batches(batches, 0):
                hashes = _Hashes()
                for text in batch.column(0).to_pylist():
                    places = _places(text, hashes)
                    hits = _within(places[column], wanted)
                    at = np.searchsorted(wanted, places[column][hits])
                    for k, partner in zip(at.tolist(), places[1 - column][hits].view(np.int64).tolist()):
                        if len(partners[k]) <= most[k]:
                            partners[k].add(partner)
            useful = {k: [None] if len(p) > most[k] else list(p) for k, p in partners.items()}
            sizes = np.array([len(p) for p in useful.values()], np.int64)
            both = [pa.array(np.repeat(wanted[list(useful)], sizes).view(np.int64)),
                    pa.array(chain.from_iterable(useful.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(both if column == 0 else both[::-1], names)

        rows = stored(docs.select("text").mapInArrow(
            search, "pattern bigint, instance bigint").distinct(), "identifier-contexts")
        useless = rows.filter(F.col(names[1 - column]).isNull()).select(key)
        found.append(rows.join(useless, key, "left_anti").select(names))
    return reduce(DataFrame.union, found)


def _found_by_context(docs: DataFrame) -> DataFrame | None:
    """(pattern, instance, kind) of identifiers without a fixed shape of their own."""
    seeds = stored(_seeds(docs), "identifier-seeds")
    known = seeds.select("instance", "kind", F.lit(1.0).alias("belief")).distinct()
    contexts = places = seeds.select("pattern", "instance")
    candidates = tried = edges = finds = None

    def known_after(places: DataFrame) -> DataFrame:
        return places.distinct().join(known, "instance").groupBy("pattern", "kind").count()

    for _ in range(GENERATIONS):
        several = known_after(contexts).filter(F.col("count") >= SEEDS).select("pattern")
        candidates = several if candidates is None else candidates.union(several)
        # With more followers than this, too few of them are known for trust.
        patterns = (known_after(places).join(candidates.distinct(), "pattern").groupBy("pattern")
                    .agg(F.ceil(F.max("count") / CONFIDENCE).alias("most")))
        if tried is not None:
            patterns = (patterns.join(tried, ["pattern", "most"], "left_anti")
                        .join(edges, "pattern", "left_anti"))
        patterns = stored(patterns, "identifier-patterns")
        if not patterns.isEmpty():
            more = _look_up(docs, patterns)
            edges = more if edges is None else edges.union(more)
            tried = patterns if tried is None else tried.union(patterns)
        elif edges is None:
            break
        trusted = stored(
            edges.join(known, "instance").groupBy("pattern", "kind").agg(F.sum("belief").alias("believed"))
            .join(edges.groupBy("pattern").count(), "pattern")
            .select("pattern", "kind", (F.col("believed") / F.col("count")).alias("trust"))
            .filter(F.col("trust") >= CONFIDENCE), "trusted-patterns")
        told = stored(edges.join(trusted, "pattern").join(known, "instance", "left_anti").groupBy("instance")
                      .agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"),
                           F.max("trust").alias("belief"),
                           F.ceil(F.count(F.lit(1)) / SPECIFIC).alias("most")), "told-identifiers")
        if told.isEmpty():
            break
        contexts = _look_up(docs, told.select("instance", "most"))
        places = places.union(contexts)
        specific = (contexts.join(trusted.select("pattern", F.lit(1).alias("_trusted")), "pattern", "left")
                    .groupBy("instance").agg((F.count("_trusted") / F.count(F.lit(1))).alias("share"))
                    .filter(F.col("share") >= SPECIFIC).select("instance"))
        new = stored(told.drop("most").join(specific, "instance"), "identifiers")
        known = known.union(new)
        finds = new if finds is None else finds.union(new)
    if finds is None:
        return None
    return edges.join(trusted.select("pattern"), "pattern").join(finds.drop("belief"), "instance")


def _added_spans(text: str | None, base: list[tuple[int, int, int]], hashes: _Hashes,
                 edges: np.ndarray, kinds: np.ndarray) -> list[tuple[int, int, int]]:
    """Where ``text`` holds one of ``edges`` (hashes of a pattern and its instance, in
    order, with their kinds) outside the fixed shapes."""
    here = combine(list(_places(text, hashes)))
    hits = np.flatnonzero(_within(here, edges))
    units = list(_UNITS.finditer(text)) if len(hits) else []
    found = []
    for at, kind in zip(hits.tolist(), kinds[np.searchsorted(edges, here[hits])].tolist()):
        unit = units[at + 2]
        start = unit.end() - len(unit[0].lstrip(_EDGES))
        end = unit.start() + len(unit[0].rstrip(_EDGES))
        if start < end and not any(a < end and start < b for _, a, b in base):
            found.append((kind, start, end))
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data per row of ``docs`` (doc_id, text).

    Returns doc_id, base (the fixed shapes) and spans (with those found by
    context), arrays of (kind, start, end) by kind and place, in characters. A
    null or empty text has none. Repeated rows are each searched, and count once
    as evidence. An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)

    def marked(edges: np.ndarray, kinds: np.ndarray):
        sent = docs.sparkSession.sparkContext.broadcast((edges, kinds))

        @F.pandas_udf(f"base {_SPANS}, more {_SPANS}")
        def search(texts: pd.Series) -> pd.DataFrame:
            base = [base_spans(t) for t in texts]
            hashes = _Hashes()
            more = [_added_spans(t, b, hashes, *sent.value) if len(sent.value[0]) else []
                    for t, b in zip(texts, base)]
            return pd.DataFrame({name: [[{"kind": k, "start": a, "end": b} for k, a, b in x] for x in spans]
                                 for name, spans in (("base", base), ("more", more))})

        return search

    context = _found_by_context(docs)
    rows = docs.select("doc_id", "text", F.array().cast(_SPANS).alias("found"))
    if context is None:
        parts = iter([(np.zeros(0, np.uint64), np.zeros(0, np.int64))])
    else:
        parts = map(_edge_hashes, _passes(stored(context.select("pattern", "instance", "kind").distinct(),
                                                 "identifier-places")))
    for i, part in enumerate(parts):
        if i:  # one part at a time in a task's memory
            rows = stored(rows.drop("base"), "personal-data")
        rows = rows.withColumn("_f", marked(*part)("text")).select(
            "doc_id", "text", "_f.base", F.concat("found", "_f.more").alias("found"))
    return rows.select("doc_id", "base", F.sort_array(F.concat("base", "found")).alias("spans"))


def _edge_hashes(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each pattern and instance, in order, and its kind."""
    edges = combine([rows[c].to_numpy(np.int64).view(np.uint64) for c in ("pattern", "instance")])
    order = np.argsort(edges)
    return edges[order], rows["kind"].to_numpy(np.int64)[order]
