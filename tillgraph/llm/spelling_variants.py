"""Groups of words that differ by one letter, and the common spelling of each rare one.

Two words one inserted, deleted or replaced letter apart have letter multisets
that differ by one (lengths one apart) or two (equal lengths). Seen as binary
vectors over (letter, how often before), such multisets agree on whole parts: the
letters are dealt into three parts, and at least two parts are equal at distance
one, at least one at distance two. Every choice of parts gives a word a signature,
so that near words share at least one; an equi-join of signatures finds all
candidates, and their edit distance is then computed.

Anagrams share all letters and would meet in ever larger groups. So a signature
also holds one half of the word: an edit in one half leaves the other as it is.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgraph.session import new_work_folder

RUN = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH, LEAST_COUNT = 7, 2
# A form is at least so many times as frequent as the words it stands for.
FORM_RATIO = 10
_PARTS = range(3)


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of all words of ``docs.text``: runs of Latin letters, only A-Z lower-cased.

    Words of fewer code points or occurrences are left out. Null and empty texts
    have no words; repeated rows count again.
    """
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(RUN), F.lit(0))).alias("word"))
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least_count)


def _letters_of_part(part: int) -> Column:
    """The letters of ``word`` that fall into one part, sorted."""
    letters = F.array_sort(F.split("word", ""))
    return F.concat_ws("", F.filter(letters, lambda letter: F.ascii(letter) % len(_PARTS) == part))


def _signatures(shorter: Column, apart: int) -> list[Column]:
    """The signatures of ``word`` for partners ``apart`` letters longer or shorter; ``shorter`` is the lesser length."""
    found = []
    half = F.floor(shorter / 2).cast("int")
    for side, text in enumerate((F.left("word", half), F.right("word", half))):
        for part in _PARTS:
            parts = [p for p in _PARTS if (p != part) == bool(apart)]
            found.append(F.xxhash64(F.lit(6 * apart + 3 * side + part), shorter, text, *[F.col("parts")[p] for p in parts]))
    return found


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, n, near, near_n) of ``words`` (word, n) that are one edit apart, in both orders."""
    prepared = words.select("word", "n", F.length("word").alias("length"), F.array(*map(_letters_of_part, _PARTS)).alias("parts"))
    length = F.col("length")

    def signed(longer: int) -> DataFrame:
        keys = F.array(*_signatures(length, 0), *_signatures(length - longer, 1))
        return prepared.select("word", "n", F.explode(keys).alias("key"))

    a, b = signed(0).alias("a"), signed(1).alias("b")
    one_edit = F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1
    pairs = (
        a.join(b, (F.col("a.key") == F.col("b.key")) & one_edit)
        .select("a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))
    )
    # Equal lengths meet in both orders already, others with the shorter word first.
    mirrored = pairs.where(F.length("word") < F.length("near")).select("near", "near_n", "word", "n")
    return pairs.union(mirrored).distinct()


def group_variants(words: DataFrame) -> DataFrame:
    """Every word of ``words`` (word, n; each word once) with its form and the root of its group.

    ``form`` is the most frequent word one edit away, the first by code points of
    several, if it is at least ten times as frequent; else null. ``root`` is the last
    word that following forms leads to, the word itself if it has none. ``n_near``
    counts the words one edit away; ``form_n`` is the form's n. No words give no rows.
    """
    spark = words.sparkSession
    folder = new_work_folder(spark, "spelling")
    words.select("word", "n").write.parquet(f"{folder}/words")
    words = spark.read.schema("word string, n long").parquet(f"{folder}/words")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    form_n = -F.col("best.less")
    has_form = form_n >= FORM_RATIO * F.col("n")
    words.join(near, "word", "left").select(
        "word",
        F.when(has_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, form_n).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.schema("word string, form string, n long, n_near long, form_n long").parquet(f"{folder}/forms")
    # Counts grow tenfold with each form, which bounds the steps; every round doubles those taken.
    most = forms.agg(F.max("form_n")).first()[0]
    steps = math.log(most, FORM_RATIO) if most else 0
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for number in range(math.ceil(math.log2(steps + 1))):
        roots.write.parquet(f"{folder}/roots-{number}")
        roots = spark.read.schema("word string, root string").parquet(f"{folder}/roots-{number}")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    found = forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return found.select("word", "form", "root", "n", "n_near", "form_n")
