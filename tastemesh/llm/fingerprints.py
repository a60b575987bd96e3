"""Threshold-scaled sketches of documents, in built-in functions only.

A sketch holds every shingle hash that lies in the lowest ``1 / scale`` of the hash range. All
documents therefore keep or drop a given shingle alike, whatever their length. Sketches merge by
union, and they estimate how much of a short text lies in a long one, which sketches of a fixed
size can't. See Irber et al., *Lightweight compositional analysis of metagenomes with FracMinHash
and minimum metagenome covers*, 2022.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat,
    conv,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tastemesh.llm.text import let, text_of, split_words
from tastemesh.operators.joins import lookup_join

SCALE = 4
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1
_HEX_DIGITS = 16


def add_sketch(
    documents: DataFrame,
    text: str = "text",
    into: str = "sketch",
    scale: int = SCALE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add each whole text's sketch, an ascending array of distinct hashes. Nothing is shuffled.

    Case and the kind of white space don't matter. A text with too few words is one shingle. The
    sketch of a null or blank text is empty, and that of a very short text may be. The column
    ``<into>_digest`` tells such texts apart: a hash of all words in order, or null without any.
    Repeated rows stay repeated, an empty table gives an empty result, and columns with the name of
    an added one are replaced.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def shingles(words: Column) -> Column:
        def shingle(start: Column) -> Column:
            members = (get(words, start + offset) for offset in range(shingle_words))
            return shiftrightunsigned(xxhash64(*members), 1)

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        return when(size(words) > 0, transform(starts, shingle)).otherwise(array())

    words = transform(split_words(lower(text_of(text))), lambda word: xxhash64(word))
    kept = downsample_sketch(let(words, shingles), scale)
    digest = let(words, lambda hashes: when(size(hashes) > 0, xxhash64(hashes)))
    sketch = sort_array(array_distinct(kept))
    return documents.withColumns({into: sketch, f"{into}_digest": digest})


def downsample_sketch(sketch: Column, scale: int) -> Column:
    """The sketch that a larger ``scale`` would have given, found without the text."""
    if scale < 1:
        raise ValueError("The scale must be at least 1.")
    return F.filter(sketch, lambda value: value <= _MAX_HASH // scale)


def merge(first: Column, second: Column) -> Column:
    """The sketch of the shingles of two texts together."""
    return sort_array(array_union(first, second))


def estimate_jaccard(
    first: Column, second: Column, digests: tuple[Column, Column] | None = None
) -> Column:
    """The estimated Jaccard similarity.

    Two empty sketches give 1 if the ``digests`` of their texts are equal, and 0 if not. Without
    digests, as for merged sketches, they count as equal.
    """
    shared = array_intersect(first, second)
    either = array_union(first, second)
    same_words = digests[0].eqNullSafe(digests[1]) if digests else lit(True)
    return coalesce(try_divide(size(shared), size(either)), same_words.cast("double"))


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of one text's shingles that another has. Null if ``part`` is empty."""
    return try_divide(size(array_intersect(whole, part)), size(part))


def serialize_sketch(
    sketch: Column, scale: int = SCALE, digest: Column | None = None
) -> Column:
    """A sketch as ``<scale>:<hashes>``, with sixteen hexadecimal digits for each hash.

    An empty sketch whose text has a ``digest`` is written as ``<scale>:<digest>:``.
    """

    def digits(value: Column) -> Column:
        return lpad(F.hex(value), _HEX_DIGITS, "0")

    written = array_join(transform(sketch, digits), "")
    if digest is not None:
        only_digest = (size(sketch) == 0) & digest.isNotNull()
        written = when(only_digest, concat(digits(digest), lit(":"))).otherwise(written)
    return concat(lit(f"{scale}:"), lower(written))


def deserialize_sketch(fingerprint: Column) -> Column:
    """The sketch that `to_text` wrote."""
    hashes = substring_index(fingerprint, ":", -1)
    digits = regexp_extract_all(hashes, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(digits, lambda value: conv(value, 16, 10).cast("long"))


def merge_sketches_by_group(sketched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The merged sketch of each group, as one row per ``hash`` so that it may be of any size."""
    return sketched.select(*by, explode("sketch").alias("hash")).distinct()


def estimate_containment(sketched: DataFrame, collection: DataFrame) -> DataFrame:
    """For each ``doc_id``, the estimated share of its shingles that a whole collection has.

    Both tables have a ``sketch`` of the same scale. An empty sketch has a null ``containment``.
    Rows that share an id, or have none, count as the parts of one document and get one result.
    Other columns are ignored, and an empty collection contains nothing.
    """
    hashes = sketched.select("doc_id", explode_outer("sketch").alias("hash"))
    known = merge_sketches_by_group(collection).withColumn("known", lit(True))
    share = try_divide(count("known"), count("hash")).alias("containment")
    return lookup_join(hashes, known, ["hash"], "left").groupBy("doc_id").agg(share)
