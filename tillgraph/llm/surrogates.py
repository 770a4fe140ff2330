"""Replacement of personal data by consistent surrogates, in Spark expressions only.

Found: e-mail and IPv4 addresses, telephone and payment card numbers, social
security numbers, and names behind a form of address. Every distinct value gets
a surrogate of its own kind derived from a secret key: digits for digits in the
same format, a valid check digit for a card, a telephone number of the same country. A name is replaced word by word, a
given name by one of the same gender, and so are all other mentions of its words
in the same document: full name, surname and given name still belong together.
The same value, however formatted, has the same surrogate everywhere; different
values never share one, nor does a surrogate equal a value that the texts really
contain: clashing values draw again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgraph.session import new_work_folder

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Forms of address by the gender that they tell. "Don" is missing: it is a given name too.
TITLES = {
    "male": ["Mr", "Mister", "Sir", "Herrn?", "Monsieur", r"M(?=\.)", "Señor", "Sr", "Господин", "Г-н"],
    "female": [
        *("Mrs", "Ms", "Miss", "Madam", "Frau", "Fräulein", "Madame", "Mme", "Mademoiselle", "Mlle"),
        *("Señora", "Sra", "Señorita", "Srta", "Doña", "Doctora", "Dra", "Profesora", "Profa", "Госпожа", "Г-жа"),
    ],
    "either": ["Dr", "Prof", "Professor", "Doctor", "Doktor", "Docteur", "Professeur", "Profesor", "Доктор", "Профессор"],
}
# Given names to draw surrogates from.
GIVEN = {
    "male latin": ["Adrian", "Bruno", "Daniel", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Simon", "Victor"],
    "female latin": ["Alma", "Clara", "Diana", "Emma", "Irene", "Laura", "Marina", "Nora", "Sara", "Vera"],
    "male cyrillic": ["Антон", "Борис", "Виктор", "Глеб", "Иван", "Максим", "Олег", "Павел", "Роман", "Степан"],
    "female cyrillic": ["Алла", "Вера", "Дарья", "Елена", "Инна", "Лидия", "Мария", "Нина", "Ольга", "Юлия"],
}
# Syllables that surnames are built from.
SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "la", "me", "ni", "ro", "sa", "te", "va", "wi", "do", "ke", "lu", "mo"],
    "cyrillic": ["ба", "де", "фи", "го", "ла", "ме", "ни", "ро", "са", "те", "ва", "ви", "до", "ке", "лу", "мо"],
}
_TITLE = "|".join(title for own in TITLES.values() for title in own)
_TITLED = rf"(?:(?:{_TITLE})(?:\.[ \u00a0]?|[ \u00a0]))+"
# A word of a name, such as Berg, O'Brien or McDonald, and what may stand before it.
_WORD = r"\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]+"
_BEFORE = r"(?:(?:von|van|der|den|de|del|la|las|los|du|zu|di|da)[ \u00a0]){0,3}"
_NAME = rf"(?:\p{{Lu}}\.[ \u00a0]?){{0,3}}{_BEFORE}{_WORD}(?:[ \u00a0-]{_BEFORE}{_WORD}){{0,2}}"
# A further digit of a telephone number.
_D = r"(?:[ .\-/\u00a0]{0,2}\d)"
# A German or British number behind its area code.
_LOCAL = r"(?:\d{5,8}|\d{3,4}[ -]\d{3,4}|\d{2}(?:[ -]\d{2}){2,3})(?!\d)"
# Behind + or 00: countries whose numbers have one length, then all others with 8 to 15 digits.
_ABROAD = (
    rf"(?:1(?:[ .-]?\(\d{{3}}\){_D}{{7}}|{_D}{{10}})|44(?: ?\(0\))?{_D}{{10}}|3[34](?: ?\(0\))?{_D}{{9}}"
    rf"|49[ .-]?(?:\(0\) ?)?[1-9]\d{{1,4}}(?: ?[/-] ?| ){_LOCAL}"
    rf"|[1-9]\d{{0,2}}[ .-]?\(\d{{1,4}}\){_D}{{5,9}}|[1-9]{_D}{{7,14}})(?!\d)"
)
_CARD = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})"
_COMPACT_ABROAD = r"00(?:3[34]\d{9}|4[49]\d{10,11})"
# Numbers as written within France, Germany and Britain, Spain, and the United States.
_NATIONAL = "|".join(
    [
        r"0[1-9](?<gap>[ .\-\u00a0]?)\d{2}(?:\k<gap>\d{2}){3}",
        rf"(?:\(0[1-9]\d{{1,4}}\) ?|0[1-9]\d{{1,4}}(?: ?[/-] ?| )){_LOCAL}",
        r"0[1-9]\d{8,10}",
        r"[6-9]\d{2}(?:(?<mark>[ -])\d{3}\k<mark>\d{3}|(?: \d{2}){3})|[89]\d \d{3} \d{2} \d{2}|[67]\d{8}",
        r"[2-9]\d{2}[ .][2-9]\d{2}[ .]\d{4}",
    ]
)
NUMBERS = "|".join(
    [
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        rf"(?<![\w+])\+{_ABROAD}",
        r"(?<![\w.])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)",
        r"(?<![\w.-])\d{3}-\d{3}-\d{4}(?![\w-])",
        r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])",
        rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)",
        rf"(?<![\w.-])(?:{_COMPACT_ABROAD}|{_CARD})(?!\w)",
        rf"(?<![\w.+-])00(?=[1-9]\d{{0,2}}[ .(/-]){_ABROAD}",
        rf"(?=[(\d])(?<![\w.,+-])(?:{_NATIONAL})(?![\w-]|[.,]\d)",
    ]
)
PATTERN = rf"{NUMBERS}|(?<![\p{{L}}\p{{N}}_]){_TITLED}{_NAME}"
# What a number's digits begin with and its surrogate keeps: 0 and the first digit of an area code,
# the first digit of a Spanish number, or a country code.
_COUNTRY = r"^(?:0\d|[6-9](?=\d{8}$)|1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Draws after which a telephone number may leave its country: there, nearly all numbers are taken.
_DRAWS_AT_HOME = 40
KINDS = ["email", "phone", "card", "ssn", "ip", "name"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _characters(value: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.substr(value, i, F.lit(1)))


def _luhn(digits: Column) -> Column:
    """The sum over a number's digits, every second one from the right doubled."""

    def weight(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * (1 + place % 2)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.transform(_characters(F.reverse(digits)), weight), F.lit(0), lambda a, b: a + b)


def _kind(value: Column) -> Column:
    """The kind of a match of PATTERN; null for a long number whose check digit is wrong."""
    return (
        F.when(value.contains("@"), "email")
        .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "ip")
        .when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), "ssn")
        .when(value.rlike(rf"^{_COMPACT_ABROAD}$"), "phone")
        .when(value.rlike(rf"^{_CARD}$"), F.when(_luhn(_digits(value)) % 10 == 0, "card"))
        .when(value.rlike(r"^[+(\d]"), "phone")
        .otherwise("name")
    )


def _canonical(kind: Column, value: Column) -> Column:
    """What all spellings of one value have in common."""
    return (
        # Neither 00 for + nor (0) is part of a number.
        F.when(kind == "phone", F.regexp_replace(value, r"^00|\(0\)|\D", ""))
        .when(kind.isin("card", "ssn"), _digits(value))
        .when(kind.isin("email", "name"), F.lower(value))
        .otherwise(value)
    )


def _pick(choices: list[str], stream: Column, at: int) -> Column:
    number = F.conv(F.substr(stream, F.lit(at), F.lit(4)), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, choices)), number % len(choices) + 1)


def _syllables(script: str, stream: Column, number: Column) -> Column:
    """That many syllables of a script, one for each hexadecimal digit behind the first four."""
    own = F.array(*map(F.lit, SYLLABLES[script]))
    picked = F.transform(_characters(stream), lambda c: F.element_at(own, F.conv(c, 16, 10).cast("int") % len(SYLLABLES[script]) + 1))
    return F.array_join(F.slice(picked, 5, number), "")


def _telephone(value: Column, digits: Column) -> Column:
    """A number of the same country and length; area codes and exchanges begin with 2 to 9."""
    size, country = F.length(value), F.regexp_extract(value, _COUNTRY, 0)
    number = F.concat(country, F.substr(digits, F.lit(1), size - F.length(country)))
    area = F.length(country) + 1
    for at in (area, F.greatest(area, size - 6)):
        number = F.overlay(number, F.translate(F.substr(number, at, F.lit(1)), "01", "89"), at)
    return number


def _drawn(key: str, kind: Column, value: Column, turn: Column) -> Column:
    """The surrogate of a canonical value at the given draw."""
    stream = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, turn.cast("string")), 256)
    digits = F.translate(stream, "abcdef", "012345")
    size = F.length(value)
    card = F.concat(F.substr(value, F.lit(1), F.lit(1)), F.substr(digits, F.lit(1), size - 2))
    check = (10 - _luhn(F.concat(card, F.lit("0"))) % 10) % 10
    octets = [(F.conv(F.substr(stream, F.lit(i), F.lit(4)), 16, 10).cast("int") % 254 + 1).cast("string") for i in (1, 5, 9, 13)]
    letters = F.translate(stream, "0123456789", "ghijklmnop")
    # A syllable more with each draw: there are always more names than values waiting for one.
    name = F.lit(None).cast("string")
    for script in SYLLABLES:
        name = F.when(value.startswith(f"surname {script} "), F.initcap(_syllables(script, stream, turn + 4))).otherwise(name)
    for group, given in GIVEN.items():
        own = F.concat(_pick(given, stream, 1), _syllables(group.split()[1], stream, turn))
        name = F.when(value.startswith(f"{group} "), own).otherwise(name)
    same_start = F.concat(F.substr(value, F.lit(1), F.lit(1)), F.substr(digits, F.lit(1), size - 1))
    return (
        F.when((kind == "phone") & (turn < _DRAWS_AT_HOME), _telephone(value, digits))
        .when(kind.isin("phone", "ssn"), same_start)
        .when(kind == "card", F.concat(card, check.cast("string")))
        .when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind == "email", F.concat(F.substr(letters, F.lit(1), F.lit(10)), F.lit("@example.org")))
        .otherwise(name)
    )


def _formatted(kind: Column, value: Column, surrogate: Column) -> Column:
    """The surrogate written as this occurrence of the value was."""
    own_digit = r"(?!^00|(?<=^0)0|(?<=\()0\))\d"
    between = F.when(kind == "phone", F.split(value, own_digit, -1)).otherwise(F.split(value, r"\d", -1))
    numbers = F.zip_with(between, _characters(surrogate), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return F.when(kind.isin("phone", "card", "ssn"), F.array_join(numbers, "")).otherwise(surrogate)


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for every distinct (kind, value), all different and none of them a real value.

    The value of a name is one word of it behind what it is: "surname latin berg", "female latin anna".
    """
    spark = values.sparkSession
    folder = new_work_folder(spark, "surrogates")
    values.select("kind", "value").distinct().write.parquet(f"{folder}/values")
    values = spark.read.parquet(f"{folder}/values")
    word = F.regexp_extract("value", r"\S+$", 0)
    real = values.select("kind", F.when(F.col("kind") == "name", F.initcap(word)).otherwise(F.col("value")).alias("surrogate"))
    taken, waiting, turn = None, values, 0
    while True:
        drawn = waiting.withColumn("surrogate", _drawn(key, F.col("kind"), F.col("value"), F.lit(turn)))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        first = first.join(real, ["kind", "surrogate"], "left_anti")
        if taken is not None:
            first = first.join(taken.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        first.select("kind", "value", "surrogate").write.parquet(f"{folder}/draw={turn}")
        taken = spark.read.parquet(*(f"{folder}/draw={i}" for i in range(turn + 1)))
        waiting = values.join(taken, ["kind", "value"], "left_anti")
        if waiting.isEmpty():
            return taken
        turn += 1


def _name_words(found: DataFrame) -> DataFrame:
    """The words of the names among (doc_id, found, kind), with the part that each plays there."""
    named = found.where("kind = 'name'")
    title = F.regexp_extract("found", rf"^{_TITLED}", 0)
    gender = F.when(title.rlike(rf"^(?:{'|'.join(TITLES['male'])})\b"), "male")
    gender = gender.when(title.rlike(rf"^(?:{'|'.join(TITLES['female'])})\b"), "female")
    words = F.regexp_extract_all(F.regexp_replace("found", rf"^{_TITLED}", ""), F.lit(rf"(?<!\p{{L}}){_WORD}"), F.lit(0))
    words = F.filter(words, lambda w: ~w.rlike(rf"^(?:{_TITLE})$"))
    part = F.when(F.col("at") == F.size("words") - 1, "surname").otherwise(F.col("gender"))
    each = named.select("doc_id", gender.alias("gender"), words.alias("words"))
    each = each.select("doc_id", "gender", "words", F.posexplode("words").alias("at", "found"))
    return each.select("doc_id", "found", F.lit("name").alias("kind"), part.alias("part"))


def _values(found: DataFrame) -> DataFrame:
    """The distinct (kind, value) of ``found``; a name's word is what it is most often."""
    times = {part: F.count_if(F.col("part") == part) for part in ("surname", "male", "female")}
    values = found.groupBy("kind", "value").agg(*(count.alias(part) for part, count in times.items()))
    most = F.greatest(*times)
    part = F.when(most == 0, F.when(F.xxhash64("value") % 2 == 0, "male").otherwise("female"))
    part = part.when(F.col("surname") == most, "surname").when(F.col("male") == most, "male").otherwise("female")
    script = F.when(F.col("value").rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    value = F.when(F.col("kind") == "name", F.concat_ws(" ", part, script, "value")).otherwise(F.col("value"))
    return values.select("kind", value.alias("value"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in text and a map ``replaced`` from kind to number of replacements.

    All other columns and all rows stay, repeated ones too; null and empty
    texts are returned as they are, with an empty map. ``docs`` must not have
    a column named ``replaced``.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "personal-data")
    matches = F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))
    found = docs.select("doc_id", F.explode(F.array_distinct(matches)).alias("found"))
    found = found.withColumn("kind", _kind(F.col("found"))).where("kind is not null").distinct()
    found.write.parquet(f"{folder}/matches")
    found = spark.read.parquet(f"{folder}/matches")
    found = found.where("kind != 'name'").withColumn("part", F.lit(None).cast("string")).unionByName(_name_words(found))
    found.withColumn("value", _canonical(F.col("kind"), F.col("found"))).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    table = surrogate_table(_values(found), key).withColumn("value", F.regexp_extract("value", r"\S+$", 0))
    written = found.select("doc_id", "found", "kind", "value").distinct().join(table, ["kind", "value"]).select(
        F.col("doc_id").alias("_doc"),
        F.struct("found", "kind", _formatted(F.col("kind"), F.col("found"), F.col("surrogate")).alias("surrogate")).alias("s"),
    )
    # One row per document, as large as what the document itself contains.
    maps = written.groupBy("_doc").agg(
        F.map_from_entries(F.collect_list(F.struct("s.found", "s"))).alias("_of"),
        F.array_join(F.collect_list(F.when(F.col("s.kind") == "name", F.col("s.found"))), "|").alias("_words"),
    )
    # A document's names are found by their words, with or without a form of address.
    names = F.concat(F.lit("(?:"), "_words", F.lit(r")(?![\p{L}\p{M}\p{N}_])"))
    names = F.concat(F.lit(rf"{NUMBERS}|(?<![\p{{L}}\p{{N}}_])"), names, F.lit(r"(?:[ \u00a0-]"), names, F.lit(")*"))
    pattern = F.when(F.col("_words") != "", names).otherwise(NUMBERS)
    has_any = F.coalesce(F.col("text").rlike(PATTERN), F.lit(False))
    others = docs.where(~has_any).withColumn("replaced", F.expr("cast(map() as map<string, int>)"))
    touched = docs.where(has_any).join(maps, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
    touched = touched.withColumn("_pattern", pattern)
    touched = touched.withColumn("_found", F.regexp_extract_all("text", F.col("_pattern"), F.lit(0)))

    def by_word(name: Column) -> Column:
        parts = F.regexp_extract_all(name, F.lit(r"[^ \u00a0-]+|[ \u00a0-]"), F.lit(0))
        return F.array_join(F.transform(parts, lambda w: F.coalesce(F.col("_of")[w]["surrogate"], w)), "")

    def is_name(match: Column) -> Column:
        return match.rlike(r"^\p{Lu}[^@]*$")

    written_as = F.transform("_found", lambda m: F.when(is_name(m), by_word(m)).otherwise(F.coalesce(F.col("_of")[m]["surrogate"], m)))
    text = F.array_join(
        F.zip_with(F.split("text", F.col("_pattern"), -1), written_as, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""
    )
    kinds = F.transform("_found", lambda m: F.when(is_name(m), "name").otherwise(F.col("_of")[m]["kind"]))

    def number(kind: str) -> Column:
        return F.size(F.filter(kinds, lambda k: k == kind))

    counts = F.map_from_arrays(F.array(*map(F.lit, KINDS)), F.array(*map(number, KINDS)))
    counts = F.map_filter(counts, lambda _, n: n > 0)
    touched = touched.withColumn("replaced", counts).withColumn("text", text)
    return others.unionByName(touched.select(*others.columns))
