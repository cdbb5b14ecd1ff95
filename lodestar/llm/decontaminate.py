"""Find benchmark questions in documents, also when their numbers and names were changed.

Texts are turned into templates: numbers, names and units become typed
placeholders, everything else stays a lower-cased word.  Windows of a fixed
number of template tokens are joined by hash.  A document's windows first pass
a bit map of fixed size made from the benchmark, so only likely matches are
shuffled.  Windows that match at the same distance from the question's start
belong to one occurrence, in which each placeholder stands for one value in the
document.  Every occurrence is judged by itself, so a document may repeat a
question several times with different values.  Questions too short for a
window, or mostly made of placeholders, are looked for word for word.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.scratch import written
from lodestar.llm.shingles import scramble, windows

# Units of measure that become a placeholder after a number.
UNITS = frozenset("""
mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds
ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days
week weeks month months year years cent cents dollar dollars euro euros percent degrees mph kmh
""".split())

NUMBER, NAME, UNIT = (np.uint64(i) for i in (1, 2, 3))
BITS = 1 << 24
# The plain hash of a word without letters and digits, and what sets windows of plain words apart.
MARK = np.uint64(8)
PLAIN = np.uint64(0x5851F42D4C957F2D)

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, list(b" \t\n\r\x0b\x0c"))
_DIGIT = np.isin(_BYTES, list(b"0123456789"))
_UPPER = np.isin(_BYTES, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_LETTER = _UPPER | np.roll(_UPPER, 32) | (_BYTES >= 128)
_END = np.isin(_BYTES, list(b".!?:"))
_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
_VALUES = scramble(scramble(_BYTES.astype(np.uint64) + np.uint64(1))) * (_LETTER | _DIGIT)
_PLACES = scramble(scramble(np.arange(1, 1025, dtype=np.uint64))) | np.uint64(1)


def template(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Template tokens of a text and the plain word hash behind each.

    Words stand between white space; only their letters and digits count, in
    lower case.  A capitalised word is a name unless it opens a sentence; a
    unit counts as one only after a number.  All words are hashed at once, as
    sums over their bytes weighted by place.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    solid = ~_SPACE[data]
    opening = solid.copy()
    opening[1:] &= ~solid[:-1]
    starts = np.flatnonzero(opening)
    if starts.size == 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)
    lower = _LOWER[data]
    accented = np.flatnonzero(data == 0xC3) + 1  # capitals from U+00C0 to U+00DE
    accented = accented[accented < data.size]
    accented = accented[(data[accented] < 0x9F) & (data[accented] != 0x97)]
    lower[accented] += 32
    counted = np.cumsum(_LETTER[data] | _DIGIT[data])
    before = counted[starts] - (_LETTER | _DIGIT)[data[starts]]
    lengths = np.diff(starts, append=data.size)
    place = counted[starts[0]:] - np.repeat(before, lengths)
    plain = np.add.reduceat(_VALUES[lower[starts[0]:]] * _PLACES[place & 1023], starts - starts[0])
    plain = scramble(plain) | np.uint64(8)
    letters = np.add.reduceat(_LETTER[data], starts, dtype=np.int64)
    number = (letters == 0) & (np.add.reduceat(_DIGIT[data], starts, dtype=np.int64) > 0)
    capital = _UPPER[data]
    capital[accented] = True
    title = (capital[starts] | capital[np.minimum(starts + 1, data.size - 1)]) & (
        np.add.reduceat(capital, starts, dtype=np.int64) == 1) & (letters > 1)
    last = np.flatnonzero(solid & ~np.append(solid[1:], False))
    opens = np.append(True, _END[data[last[:-1]]])
    tokens = np.where(number, NUMBER, plain)
    tokens[title & ~opens] = NAME
    after = 1 + np.flatnonzero(number[:-1])
    if after.size:
        tokens[after[np.isin(plain[after], _unit_words())]] = UNIT
    return tokens, plain


@cache
def _unit_words() -> np.ndarray:
    return np.array([template(unit)[1][0] for unit in sorted(UNITS)])


def _cells(hashes: np.ndarray) -> np.ndarray:
    return scramble(hashes) % np.uint64(BITS)


def _plain_windows(plain: np.ndarray, width: int) -> np.ndarray:
    return windows(scramble(plain), width) ^ PLAIN


def _item_windows(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    """Windows of benchmark items; those that are mostly placeholders say nothing and are left out.

    An item without any other window gets windows of plain words, and their
    length in ``plain``: the whole item if it is no longer than a window.
    """
    for batch in batches:
        rows = []
        for item, text in zip(batch["item_id"], batch["text"]):
            tokens, plain = template(text)
            literal = np.zeros(0, dtype=np.int64)
            if tokens.size >= width:
                hashes = windows(scramble(tokens), width)
                literal = np.flatnonzero(
                    np.convolve(tokens > UNIT, np.ones(width, dtype=int), "valid") * 2 >= width)
            for at in literal:
                slots = at + np.flatnonzero(tokens[at:at + width] <= UNIT)
                rows.append((hashes[at].astype(np.int64), item, 0, literal.size, at, slots,
                             plain[slots].astype(np.int64), tokens[slots] == NAME))
            if literal.size == 0 and (plain != MARK).any():
                hashes = _plain_windows(plain, width).astype(np.int64)
                rows += [(h, item, min(width, plain.size), hashes.size, at, [], [], []) for at, h in enumerate(hashes)]
        yield pd.DataFrame(rows, columns=["window", "item_id", "plain", "windows", "at", "slots", "item_values",
                                          "named"])


def _doc_windows(batches: Iterator[pd.DataFrame], width: int, lengths: list[int],
                 bitmap) -> Iterator[pd.DataFrame]:
    """Windows of documents that the benchmark may have, also of as many plain words as in ``lengths``."""
    known = np.unpackbits(bitmap.value).view(bool)
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"], batch["text"]):
            tokens, plain = template(text)
            for length in lengths:
                if tokens.size >= length:
                    hashes = _plain_windows(plain, length)
                    rows += [(doc, hashes[at].astype(np.int64), at, [])
                             for at in np.flatnonzero(known[_cells(hashes)])]
            if tokens.size < width:
                continue
            hashes = windows(scramble(tokens), width)
            for at in np.flatnonzero(known[_cells(hashes)]):
                slots = at + np.flatnonzero(tokens[at:at + width] <= UNIT)
                rows.append((doc, hashes[at].astype(np.int64), at, plain[slots].astype(np.int64)))
        yield pd.DataFrame(rows, columns=["doc_id", "window", "place", "doc_values"])


def _mark_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        cells = _cells(batch["window"].to_numpy(dtype=np.int64).view(np.uint64)).astype(np.int64)
        yield pd.DataFrame({"cell": cells, "plain": batch["plain"]}).drop_duplicates()


def _steadiness(read: dict[tuple[int, bool], dict[int, set[int]]]) -> tuple[float, float]:
    """Share of an item's values that are read in one way: those that must be, and repeated numbers.

    ``read`` has, by value and whether it is a name, what each of its slots
    stands for.  Any slot must be read in one way, a repeated name in all slots.
    """
    torn = [any(len(new) > 1 for new in slots.values()) for slots in read.values()]
    names = [len(set().union(*slots.values())) > 1 for (_, name), slots in read.items() if name and len(slots) > 1]
    numbers = [len(set().union(*slots.values())) > 1 for (_, name), slots in read.items()
               if not name and len(slots) > 1]
    share = [1 - sum(x) / max(1, len(x)) for x in (torn, names, numbers)]
    return min(share[:2]), share[2]


def best_occurrence(hits: list[dict], total: int, coverage: float,
                    consistency: float) -> tuple[float, bool, float] | None:
    """(coverage, exact, consistency) of an item's best occurrence in a document; None below the limits.

    An occurrence starts from the windows at one distance from the item's start
    and takes in the other windows from the nearest distance on, so words put
    in or left out do not end it.  Windows with unchanged values count together
    wherever they stand.

    A name that the item repeats must stand for one and the same name in the
    document.  Repeated numbers may be equal by chance: if they are replaced
    differently the consistency falls by up to a tenth, but they do not decide.
    """
    there: dict[int, dict[int, dict]] = defaultdict(dict)
    for hit in hits:
        there[hit["at"]][hit["place"] - hit["at"]] = hit
    unchanged = sum(any(h["item_values"] == h["doc_values"] for h in found.values()) for found in there.values())
    best = (unchanged / total, True, 1.0) if unchanged >= coverage * total else None
    shifts = {at: sorted(found) for at, found in there.items()}
    for start in sorted({shift for found in shifts.values() for shift in found}):
        nearest = []
        for at, found in shifts.items():
            i = bisect_left(found, start)
            shift = min(found[max(0, i - 1):i + 1], key=lambda x: abs(x - start))
            nearest.append((abs(shift - start), at, shift))
        read: dict[tuple[int, bool], dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        exact = True
        for n, (_, at, shift) in enumerate(sorted(nearest), 1):
            hit = there[at][shift]
            for slot, old, name, new in zip(hit["slots"], hit["item_values"], hit["named"], hit["doc_values"]):
                exact &= old == new
                read[old, name][slot].add(new)
            steady, numbers = _steadiness(read)
            if n >= coverage * total and steady >= consistency:
                best = max(best or (0.0, False, 0.0), (n / total, exact, steady * (1 - 0.1 * (1 - numbers))))
    return best


def _judge(batches: Iterator[pa.RecordBatch], coverage: float, consistency: float) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()),
                        ("consistency", pa.float64()), ("exact", pa.bool_())])
    for batch in batches:
        rows = []
        for pair in batch.to_pylist():
            if best := best_occurrence(pair["hits"], pair["windows"], coverage, consistency):
                rows.append({"doc_id": pair["doc_id"], "item_id": pair["item_id"], "coverage": best[0],
                             "exact": best[1], "consistency": best[2]})
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = 8,
                      coverage: float = 0.5, consistency: float = 0.8) -> DataFrame:
    """Benchmark items that a document repeats, word for word or with other values.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``item_id`` and,
    for the item's best occurrence in the document, ``coverage`` (share of the
    item's windows found), ``consistency`` (share of the item's placeholder
    values, and of its repeated names, that stand for one value; 1 without
    placeholders) and ``exact`` (all values unchanged), for pairs that reach
    both limits.  Items without a window of mostly literal words, such as those
    of less than ``width`` words, match word for word only, by the letters and
    digits of their words.  Null texts and texts without letters and digits
    match nothing.  Repeated rows count once.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where("text is not null")
    items = benchmark.select("item_id", "text").where("text is not null and item_id is not null")
    items = written(items.distinct().mapInPandas(
        partial(_item_windows, width=width),
        "window long, item_id long, plain long, windows long, at long, slots array<long>, item_values array<long>, "
        "named array<boolean>"),
        "benchmark-windows")
    cells = items.select("window", "plain").mapInPandas(_mark_cells, "cell long, plain long").distinct().toPandas()
    known = np.zeros(BITS, dtype=bool)
    known[cells["cell"].to_numpy(dtype=np.int64)] = True
    lengths = sorted({int(n) for n in cells["plain"].unique()} - {0})
    found = docs.mapInPandas(
        partial(_doc_windows, width=width, lengths=lengths, bitmap=spark.sparkContext.broadcast(np.packbits(known))),
        "doc_id long, window long, place long, doc_values array<long>")
    pairs = found.join(items, "window").groupBy("doc_id", "item_id").agg(
        F.max("windows").alias("windows"),
        F.collect_set(F.struct("at", "place", "slots", "item_values", "named", "doc_values")).alias("hits"))
    return pairs.where(F.size(F.array_distinct("hits.at")) >= coverage * F.col("windows")).mapInArrow(
        partial(_judge, coverage=coverage, consistency=consistency),
        "doc_id long, item_id long, coverage double, consistency double, exact boolean")


def decontaminated(docs: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """``docs`` without the documents that :func:`benchmark_matches` finds; columns as they are."""
    leaks = benchmark_matches(docs, benchmark, **limits).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
