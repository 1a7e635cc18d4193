"""I-Match fingerprints over randomised lexicon subsets, in DataFrame functions only.

The lexicon holds the terms whose document frequency lies in a band, so neither
words that every text has nor one-off strings count. Random subsets of it are
drawn by hash. For each subset, a document's distinct terms in it are sorted and
hashed; two documents are alike in a subset if these hashes agree. Long texts
use sparser subsets than short ones, so that each subset holds few of a text's
terms and an edit leaves many subsets untouched.

Each fingerprint also has marks of random subsets of all the text's own terms.
They are compared where one of two texts has hardly a term of the lexicon.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Subsets per level. At level n, a subset holds one in 2**n terms, but at most one in SUBSETS.
SUBSETS = 64
#: Terms are separated by ASCII white space and punctuation.
BETWEEN = r"""[\x20\x09-\x0D.,;:!?()\[\]"*#$%&|]+"""

#: Stands in place of the level in marks of a text's own terms; sorts after all levels.
OWN = "ff"


def distinct_terms(text: Column | str) -> Column:
    """A text's different words in lower case."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), BETWEEN)), "")


def band_lexicon(texts: DataFrame, rarest: float = 0.001, commonest: float = 0.05) -> DataFrame:
    """Hashes of the terms found in a share of the different texts between ``rarest`` and ``commonest``.

    Copies count once, else a large group of them would push its own terms out.
    The lexicon has at most (mean number of distinct terms) / ``rarest`` terms,
    however many texts there are.
    """
    documents = texts.select(F.xxhash64("text")).distinct().count()
    return (
        texts.select("text").distinct().select(F.explode(distinct_terms("text")).alias("term"))
        .groupBy(F.xxhash64("term").alias("term"))
        .count()
        .where(F.col("count").between(rarest * documents, max(1.0, commonest * documents)))
        .select("term")
    )


def _own_marks(texts: DataFrame) -> DataFrame:
    """Replace ``hashes``, sorted hashes of terms, by ``own``: a mark of the first in each of 64 subsets."""
    subset = lambda term: F.shiftrightunsigned(term, 58)
    first = lambda term, i: (i == 0) | (subset(term) != subset(F.get("hashes", i - 1)))
    mark = lambda term: F.format_string(f"{OWN}%02x%04x", subset(term), term.bitwiseAND(F.lit(0xFFFF)))
    return texts.withColumn("own", F.transform(F.filter("hashes", first), mark)).drop("hashes")


def fingerprints(texts: DataFrame, lexicon: DataFrame, keys: list[str], also: Sequence[str] = ()) -> DataFrame:
    """Each text's fingerprint as ``marks``: level, subset and hash in hex, sorted.

    Args:
        texts: ``keys``, which identify a text, and ``text``. Where the rows lie
            together by some of the keys already, nothing is shuffled.
        also: further columns to keep. They travel with one term of each text, so keep ``keys`` few.
        lexicon: ``term`` hashes; its size is bounded, so it is broadcast.
    """
    ends = F.lit("")  # one more "term" for each text, so that none is lost
    kept = F.struct(F.lit(0).alias("_"), *also).alias("kept")
    listed = texts.select(*keys, kept, distinct_terms("text").alias("terms"))
    hashes = F.sort_array(F.transform(F.when(F.size("terms") > 0, F.col("terms")).otherwise(F.array(ends)), lambda t: F.xxhash64(t)))
    listed = _own_marks(listed.withColumn("hashes", hashes))
    word = lambda term, own, kept: F.struct(term.alias("word"), own.alias("own"), kept.alias("kept"))
    none = [F.lit(None).cast(listed.schema[c].dataType) for c in ("own", "kept")]
    every = F.concat(F.transform("terms", lambda t: word(t, *none)), F.array(word(ends, F.col("own"), F.col("kept"))))
    level = F.floor(F.log2(F.size("terms") + 1.0)).cast("int").alias("level")
    words = listed.select(*keys, level, F.inline(every))
    known = lexicon.select("term").union(lexicon.sparkSession.range(1).select(F.xxhash64(ends).alias("term")))
    subsets = F.greatest(F.lit(SUBSETS), F.pow(F.lit(2.0), F.col("at")).cast("long"))
    in_subsets = (
        words.withColumn("term", F.xxhash64("word"))
        .join(F.broadcast(known), "term")
        .withColumn("at", F.explode(F.when(F.col("word") == ends, F.array(F.lit(-1))).otherwise(F.array("level", F.col("level") + 1))))
        .withColumn("subset", F.when(F.col("at") < 0, 0).otherwise(F.pmod(F.xxhash64("term", "at"), subsets)))
        .where(F.col("subset") < SUBSETS)
        .groupBy(*keys, "at", "subset")
        .agg(F.xxhash64(F.sort_array(F.collect_set("term"))).alias("of_terms"), F.flatten(F.collect_list("own")).alias("own"), F.max("kept").alias("kept"))
    )
    code = F.format_string("%02x%02x%04x", "at", "subset", F.col("of_terms").bitwiseAND(F.lit(0xFFFF)))
    marks = F.concat(F.collect_list(F.when(F.col("at") >= 0, code)), F.flatten(F.collect_list("own")))
    found = in_subsets.groupBy(*keys).agg(F.sort_array(marks).alias("marks"), F.max("kept").alias("kept"))
    return found.select(*keys, *[F.col(f"kept.{c}").alias(c) for c in also], "marks")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of agreeing subsets, from 0 to 1, on the levels that both fingerprints have.

    Where they share no level, as one text has far more terms, or one has few
    marks of the lexicon, the subsets of the texts' own terms are compared.
    """
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    level = lambda mark: F.substring(mark, 1, 2)
    first = lambda marks: level(F.get(marks, F.lit(0)))
    last = lambda marks: level(F.get(marks, F.size(marks) - 1))
    of_lexicon = lambda marks: F.filter(marks, lambda m: level(m) != OWN)
    of_own = lambda marks: F.filter(marks, lambda m: level(m) == OWN)
    once = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))  # else computed again for each mark
    pair = lambda a, b: F.struct(a.alias("a"), b.alias("b"))

    def comparable(x: Column) -> Column:
        few = (4 * F.size(x.lexicon.a) < F.size(x.own.a)) | (4 * F.size(x.lexicon.b) < F.size(x.own.b))
        apart = (last(x.lexicon.a) < first(x.lexicon.b)) | (last(x.lexicon.b) < first(x.lexicon.a))
        return F.when(few | apart, x.own).otherwise(x.lexicon)

    def share(x: Column) -> Column:
        lowest, highest = F.greatest(first(x.a), first(x.b)), F.least(last(x.a), last(x.b))
        within = lambda marks, at: F.size(F.filter(marks, lambda m: level(m).between(at.lowest, at.highest)))
        compared = once(F.struct(lowest.alias("lowest"), highest.alias("highest")), lambda at: within(x.a, at) + within(x.b, at))
        return F.when(compared > 0, 2.0 * F.size(F.array_intersect(x.a, x.b)) / compared).otherwise(0.0)

    kinds = F.struct(pair(of_lexicon(a), of_lexicon(b)).alias("lexicon"), pair(of_own(a), of_own(b)).alias("own"))
    return once(once(kinds, comparable), share)
