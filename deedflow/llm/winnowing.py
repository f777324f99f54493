"""Document fingerprints by winnowing.

Of every ``window`` neighbouring word k-grams the one with the smallest hash is kept, the
rightmost of equals, together with its position. Texts that share a run of ``window + k - 1``
words therefore share a fingerprint entry, wherever the run stands. In scripts that are
written without blanks every character counts as a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.llm.expressions import bind
from deedflow.session import new_work_dir
from deedflow.sources.publish import write_table

PLACES = 1 << 31
#: Letters of scripts without blanks: Thai to Khmer, kana, and Chinese characters.
UNSPACED = r"([\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}])"


def winnow(text: Column, k: int = 3, window: int = 5) -> Column:
    """The chosen k-grams of a text in order: hash bits above, 2^31 - 1 - position in the low 31.

    The smallest such number in a window has the smallest hash and of equal hashes the
    last position. Words end at each blank or line feed. Null counts as the empty text,
    and a text of fewer than ``k`` words is one gram.
    """
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\n"), F.lit(" "))
    words = F.split(F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, "$1 ")).otherwise(text), " ")

    def grams(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - (k - 1), F.lit(1)))
        return F.transform(starts, lambda w, i: (
            F.xxhash64(w, *[F.get(words, i + j) for j in range(1, k)])
            .bitwiseAND(F.lit(-PLACES)).bitwiseOR(F.lit(PLACES - 1) - i)
        ))

    def smallest(grams: Column) -> Column:
        starts = F.slice(grams, 1, F.greatest(F.size(grams) - (window - 1), F.lit(1)))
        return F.array_distinct(F.transform(
            starts, lambda g, i: F.least(g, *[F.get(grams, i + j) for j in range(1, window)])
        ))

    return bind(bind(words, grams), smallest)


def gram_hashes(entries: Column) -> Column:
    """The distinct hashes of a fingerprint's entries, 32 bits each."""
    return F.array_distinct(F.transform(entries, lambda entry: F.shiftright(entry, 32).cast("int")))


def written(entries: Column) -> Column:
    """A fingerprint as text: its numbers, separated by blanks."""
    return F.array_join(entries.cast("array<string>"), " ")


def likeness(a: Column, b: Column) -> Column:
    """Twice the shared hashes over all of both (distinct ones each): 1 for equal fingerprints."""
    return 2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def following_ids(ids: DataFrame) -> DataFrame:
    """For each doc_id the next smaller one, ``next_id``; the largest follows the smallest.

    The ids are dealt into ranges; only the ends of the ranges are compared with each other.
    """
    dealt = write_table(
        ids.where("doc_id IS NOT NULL").select("doc_id").distinct().repartitionByRange("doc_id")
        .withColumn("part", F.spark_partition_id()),
        new_work_dir(ids.sparkSession, "id_ranges"),
    )
    ends = dealt.groupBy("part").agg(F.max("doc_id").alias("highest"))
    order = Window.partitionBy(F.lit(0)).orderBy("part")  # one row per range
    all_parts = Window.partitionBy(F.lit(0))
    before = ends.select("part", F.coalesce(
        F.lag("highest").over(order), F.max("highest").over(all_parts)).alias("before"))
    inside = F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return (
        dealt.withColumn("inside", inside).join(F.broadcast(before), "part")
        .select("doc_id", F.coalesce("inside", "before").alias("next_id"))
    )


def compare_with_edit(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited form of it, and how alike they are.

    The edit replaces the last third of the text by as much of the start of the next
    document, by falling doc_id. Likeness to the edited text shows how well fingerprints
    survive edits; likeness to the next document shows how far apart unrelated texts are.
    Null texts count as empty; rows without an id are left out. Of several texts with one id,
    each gives a row, and one of them is the next document of its neighbour.

    Texts are shuffled once. The neighbour gets only as much of a text's start as its edit
    needs, and the hashes of its fingerprint.
    """
    texts = (
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartition("doc_id")
    )
    third = F.floor(F.length("text") / 3).cast("int")
    needed = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.coalesce(third, F.lit(0))).alias("needed"))
    asked = following_ids(docs).join(needed, "doc_id").withColumnRenamed("doc_id", "edited_id")
    one_each = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    starts = (
        texts.withColumn("copy", one_each).where("copy = 1")
        .join(asked.hint("merge"), F.col("doc_id") == F.col("next_id"))
        .select("edited_id", F.substring("text", F.lit(1), F.col("needed")).alias("next_start"),
                gram_hashes(winnow(F.col("text"))).alias("next_hashes"))
    )
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third),
                      F.substring("next_start", F.lit(1), third))
    return (
        texts.join(starts.hint("merge"), F.col("doc_id") == F.col("edited_id"))
        .select("doc_id", F.length("text").cast("long").alias("n_chars"), winnow(F.col("text")).alias("entries"),
                "next_hashes", edited.alias("edited"))
        .withColumn("edited_entries", winnow(F.col("edited")))
        .withColumn("hashes", gram_hashes(F.col("entries")))
        .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                written(F.col("entries")).alias("fingerprint"),
                written(F.col("edited_entries")).alias("edited_fingerprint"),
                likeness(F.col("hashes"), gram_hashes(F.col("edited_entries"))).alias("near_edited"),
                likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"))
    )
