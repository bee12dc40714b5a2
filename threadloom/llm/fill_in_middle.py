"""Rearranging texts so that a model learns to fill in their middle.

A text is a row of units: words of A-Z and a-z, and every other character by itself. It is
cut after two numbers of units, and the parts are put in an order that leaves the middle
for last, each behind a marker.

To find the cuts, every byte gets a class, and a wavelet matrix counts the bytes of each
class before any place with two lookups. Units and characters before a place are sums of
such counts, so a cut is found by bisection on the number of units before it, for all
texts of a slab at once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm.shingles import slabs
from threadloom.llm.tables import read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Classes of bytes: a letter within a word, a byte within a character, a word's first
# letter, and the first byte of any other character.
WITHIN_WORD, WITHIN_CHARACTER, WORD, CHARACTER = range(4)
UNITS = (WORD, CHARACTER)
CHARACTERS = (WITHIN_WORD, WORD, CHARACTER)

_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_CONTINUES = (np.arange(256) & 0xC0) == 0x80


def byte_classes(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The class of each byte of UTF-8 texts that begin at ``edges``."""
    letter = _LETTER[data]
    follows = np.zeros(len(data), dtype=bool)
    follows[1:] = letter[:-1]
    follows[edges[edges < len(data)]] = False
    return np.where(letter, np.where(follows, WITHIN_WORD, WORD), np.where(_CONTINUES[data], WITHIN_CHARACTER, CHARACTER))


class WaveletMatrix:
    """Counts of each symbol before any place of a sequence of small integers.

    One row of bits per binary digit, highest first; each row orders the sequence by the
    digits above it. A symbol is followed through the rows by counting equal bits.
    """

    def __init__(self, symbols: np.ndarray, digits: int = 2):
        self.ones, self.zeros = [], []
        for digit in reversed(range(digits)):
            bit = (symbols >> digit) & 1
            self.ones.append(np.append(0, np.cumsum(bit)))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.append(symbols[bit == 0], symbols[bit == 1])

    def rank(self, symbol: int, place: np.ndarray) -> np.ndarray:
        """How many of the ``place`` first symbols equal ``symbol``."""
        first = np.zeros_like(place)
        for row, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            if symbol >> (len(self.ones) - 1 - row) & 1:
                first, place = zeros + ones[first], zeros + ones[place]
            else:
                first, place = first - ones[first], place - ones[place]
        return place - first

    def count(self, symbols: tuple[int, ...], place: np.ndarray) -> np.ndarray:
        """How many of the ``place`` first symbols are any of ``symbols``."""
        return sum(self.rank(s, place) for s in symbols)


def places_after(matrix: WaveletMatrix, start: np.ndarray, end: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Where the unit after the first ``units`` of each text begins, or the text ends."""
    wanted = matrix.count(UNITS, start) + units
    low, high = start.copy(), end.copy()
    # The last place that has no more than the wanted units before it.
    while (low < high).any():
        middle = (low + high + 1) // 2
        fits = matrix.count(UNITS, middle) <= wanted
        low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
    return low


def rearrange(docs: DataFrame, first: Column, second: Column, plain: Column, suffix_first: Column) -> DataFrame:
    """Cut the ``text`` of every row of ``docs`` and put its middle last.

    With n units in a text, the cuts come after ``first`` % (n + 1) and ``second`` % (n + 1)
    of them, in either order; a null number counts as 0. A text stays as it is (form ``plain``) where ``plain`` holds,
    where it is empty or null, or where it has one of the markers. Otherwise it becomes
    ``<P>`` prefix ``<S>`` suffix ``<M>`` middle (form ``psm``), or with ``suffix_first``
    ``<S>`` suffix ``<P>`` prefix ``<M>`` middle (form ``spm``).

    Returns the other columns of ``docs`` with n, form, prefix_chars and middle_chars
    (characters; null if plain) and output, which take the place of columns so named.
    """
    made = ["n", "form", "prefix_chars", "middle_chars", "output"]
    kept = [c for c in docs.columns if c != "text" and c not in made]
    text = F.coalesce("text", F.lit(""))
    whole = plain | (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    rows = docs.select(
        F.struct(*kept).alias("row"), text.alias("text"), *(F.coalesce(c.cast("long"), F.lit(0)).alias(name) for c, name in ((first, "first"), (second, "second"))),
        F.when(whole, "plain").when(suffix_first, "spm").otherwise("psm").alias("form"),
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, edges in slabs(batch.column("text")):
                part = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), *_cut_slab(part, data, edges)], ["row", *made]
                )

    shape = rows.select("row").schema
    for name, kind in zip(made, ("long", "string", "long", "long", "string")):
        shape = shape.add(name, kind)
    return rows.mapInArrow(cut, shape).select("row.*", *made)


def _cut_slab(part: pa.RecordBatch, data: np.ndarray, edges: np.ndarray) -> list[pa.Array]:
    """n, form, prefix_chars, middle_chars and output of some whole texts."""
    matrix = WaveletMatrix(byte_classes(data, edges))
    start, end = edges[:-1], edges[1:]
    n = matrix.count(UNITS, end) - matrix.count(UNITS, start)
    cuts = np.sort([part.column(c).to_numpy() % (n + 1) for c in ("first", "second")], axis=0)
    left, right = (places_after(matrix, start, end, units) for units in cuts)
    chars = [matrix.count(CHARACTERS, place) for place in (start, left, right)]
    forms = part.column("form")
    plain = pc.equal(forms, "plain").to_numpy(zero_copy_only=False)
    raw, output = data.tobytes(), []
    p, s, m = (marker.encode() for marker in (PREFIX, SUFFIX, MIDDLE))
    for form, a, b, c, d in zip(forms.to_pylist(), start.tolist(), left.tolist(), right.tolist(), end.tolist()):
        if form == "plain":
            output.append(raw[a:d])
        elif form == "psm":
            output.append(b"".join((p, raw[a:b], s, raw[c:d], m, raw[b:c])))
        else:
            output.append(b"".join((s, raw[c:d], p, raw[a:b], m, raw[b:c])))
    return [
        pa.array(n), forms, pa.array(chars[1] - chars[0], mask=plain), pa.array(chars[2] - chars[1], mask=plain),
        pa.array(output, pa.binary()).cast(pa.string()),
    ]


def restored(output: str | Column, form: str | Column) -> Column:
    """The text that :func:`rearrange` made ``output`` from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    # The markers stand nowhere else, so the parts are what lies between them.
    part = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(part[1], part[3], part[2]))
        .otherwise(F.concat(part[2], part[3], part[1]))
    )


def documents_with_middle_last(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rearrange nine tenths of all documents, a fifth of those with the suffix first.

    All choices follow from a hash of the id. Returns doc_id, n, form, prefix_chars,
    middle_chars and the digests of the output and of the text restored from it.
    """
    docs = read(spark, sf_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cut = rearrange(docs, draw[0], draw[1], draw[2] % 100 >= 90, draw[3] % 100 < 20)
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
