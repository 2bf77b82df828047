"""I-Match fingerprints: hashes of a document's terms in random parts of a lexicon.

The lexicon holds the terms whose inverse document frequency lies in a chosen
band: words that are neither everywhere nor too rare to matter. It is split at
random into many small subsets. A document's distinct lexicon terms are sorted
and hashed subset by subset; an edit changes only the hashes of the subsets
that its words fall into, so the share of equal hashes tells how alike two
documents are.

A term in the band occurs in at least ``exp(-highest_idf)`` of all documents.
The lexicon therefore has at most ``exp(highest_idf)`` times as many terms as a
document has on average, however large the corpus is, and is small enough to be
looked up in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.llm.tables import text_or_empty

LOWEST_IDF = 2.3  # in at most a tenth of the documents
HIGHEST_IDF = 6.9  # in at least a thousandth of the documents
LOOKUP_SLOTS = 65_536
#: Subsets are drawn from the whole lexicon and, for long documents, from a sixteenth of it.
THINNING = (1, 16)
#: 8 times 8 subsets at each thinning.
SPLIT = 8


def distinct_terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words (letters and digits) of a text."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon(terms: DataFrame, lowest: float = LOWEST_IDF, highest: float = HIGHEST_IDF) -> DataFrame:
    """Terms (column ``term``) whose inverse document frequency lies in the band.

    ``terms`` has one row per document with its distinct terms in ``terms``.
    """
    documents = terms.count()
    found = terms.select(F.explode_outer("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log(F.lit(float(max(documents, 1))) / F.col("df"))
    return found.where(F.col("term").isNotNull() & idf.between(lowest, highest)).select("term")


def _lookup(terms: DataFrame) -> Column:
    """The lexicon as one array of slots, found by a term's remainder."""
    slots = terms.groupBy(F.pmod("term", F.lit(LOOKUP_SLOTS)).alias("slot")).agg(F.collect_list("term").alias("held"))
    every = terms.sparkSession.range(LOOKUP_SLOTS).join(slots, F.col("id") == F.col("slot"), "left")
    held = F.coalesce("held", F.array().cast("array<bigint>")).alias("held")
    in_order = F.array_sort(F.collect_list(F.struct("id", held)))
    return every.agg(F.transform(in_order, lambda s: s["held"])).scalar()


def keep_lexicon_terms(docs: DataFrame, terms: str, text: str, lookup: Column) -> DataFrame:
    """Reduce the array column ``terms`` to the lexicon's terms, sorted.

    A document without any lexicon term has a hash of its whole text as its
    only term, or no term if the text is empty.
    """

    def held(term):
        slot = (F.pmod(term, F.lit(LOOKUP_SLOTS)) + 1).cast("int")
        return F.array_contains(F.element_at("_lexicon", slot), term)

    kept = docs.withColumn("_lexicon", lookup).withColumn(terms, F.sort_array(F.filter(terms, held))).drop("_lexicon")
    alone = (F.size(terms) == 0) & (F.col(text) != "")
    return kept.withColumn(terms, F.when(alone, F.array(F.xxhash64(text))).otherwise(F.col(terms)))


def subset_hashes(terms: Column) -> Column:
    """One small hash per lexicon subset, -1 where the document has no term in it."""

    def part(of, shift, count, at):
        return F.filter(of, lambda t: F.pmod(F.shiftrightunsigned(t, shift), F.lit(count)) == at)

    def hashed(subset):
        return F.when(F.size(subset) == 0, -1).otherwise(F.pmod(F.xxhash64(subset), F.lit(256))).cast("int")

    numbers = F.sequence(F.lit(0), F.lit(SPLIT - 1))
    thinned = F.array(*[part(terms, 40, thin, 0) for thin in THINNING])
    coarse = F.flatten(F.transform(thinned, lambda k: F.transform(numbers, lambda a: part(k, 20, SPLIT, a))))
    fine = F.flatten(F.transform(coarse, lambda c: F.transform(numbers, lambda b: part(c, 30, SPLIT, b))))
    return F.transform(fine, hashed)


def as_text(hashes: Column) -> Column:
    """Two characters per subset: hexadecimal digits, or dots where it is empty."""
    digits = F.transform(hashes, lambda h: F.when(h < 0, "..").otherwise(F.lpad(F.lower(F.hex(h)), 2, "0")))
    return F.array_join(digits, "")


def likeness(left: Column, right: Column) -> Column:
    """Share of equal hashes among the subsets that either document has terms in."""
    pairs = F.zip_with(left, right, lambda a, b: F.when(F.greatest(a, b) >= 0, F.when(a == b, 1).otherwise(0)))
    used = F.filter(pairs, lambda p: p.isNotNull())
    equal = F.size(F.filter(used, lambda p: p == 1))
    return F.when(F.size(used) == 0, 1.0).otherwise(equal / F.size(used)).cast("double")


def beside_next(docs: DataFrame, order: str, blocks: int) -> DataFrame:
    """Add ``next``: a struct of the columns of the row that follows by descending ``order``.

    The last row is followed by the first. Rows are dealt into blocks of
    neighbouring keys; the first row of each block also goes to the block that
    precedes it, so every block finds its followers by itself.
    """
    shares = [i / blocks for i in range(1, blocks + 1)]
    tops = docs.agg(F.percentile_approx(order, shares, 10_000 + 10 * blocks)).first()[0]
    tops = sorted(set(tops or []))
    bounds = F.lit(tops) if tops else F.array().cast("array<bigint>")
    own = F.size(F.filter(bounds, lambda b: b < F.col(order)))
    place = F.array_position(bounds, F.col(order))
    home = F.struct(own.alias("block"), F.lit(False).alias("guest"))
    visit = F.struct(F.pmod(place, F.lit(max(len(tops), 1))).cast("int").alias("block"), F.lit(True).alias("guest"))
    columns = docs.columns
    dealt = docs.withColumn("_at", F.explode(F.when(place > 0, F.array(home, visit)).otherwise(F.array(home))))
    followed = Window.partitionBy("_at.block").orderBy("_at.guest", F.desc(order), "tie")
    return (
        dealt.withColumn("next", F.lead(F.struct(*columns)).over(followed))
        .where(~F.col("_at.guest"))
        .drop("_at")
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and a half-edited version of it.

    The edited text ends with the beginning of the next document by descending
    id. ``near_edited`` and ``near_next`` tell how alike the document is to its
    edited version and to that next document. A null text counts as empty, and
    a null id comes after all others.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", text_or_empty("text").alias("text"))
    docs = docs.withColumn("terms", distinct_terms(F.col("text")))
    lookup = _lookup(lexicon(docs.select("terms")))
    keyed = keep_lexicon_terms(docs, "terms", "text", lookup).select(
        "doc_id",
        "text",
        F.coalesce(F.col("doc_id"), F.lit(-(2**63))).alias("key"),
        F.xxhash64("text").alias("tie"),
        subset_hashes(F.col("terms")).alias("hashes"),
    )
    blocks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    half = F.floor(F.char_length("text") / 2)
    edited = F.concat(
        F.substring("text", F.lit(1), (F.char_length("text") - half).cast("int")),
        F.substring("next.text", F.lit(1), half.cast("int")),
    )
    pairs = beside_next(keyed, "key", blocks).withColumn("edited", edited)
    pairs = keep_lexicon_terms(pairs.withColumn("terms", distinct_terms(F.col("edited"))), "terms", "edited", lookup)
    pairs = pairs.withColumn("edited_hashes", subset_hashes(F.col("terms")))
    return pairs.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("hashes")).alias("fingerprint"),
        as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next.hashes")).alias("near_next"),
    )
