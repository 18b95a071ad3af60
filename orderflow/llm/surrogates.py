"""Replacement of personal data by surrogates of the same kind and form.

A surrogate follows from a secret key and the value that it replaces, so that
one person stays one person in the whole corpus and in later runs. It keeps
what readers and models rely on: punctuation, lengths, country prefixes, the
script of a name and the gender that its title tells. Names are replaced word
by word, so that "Mr. Lee" and "Mrs. Ann Lee" still share a surname. A title
tells a name; the same words elsewhere in the document are replaced too, so that
a person named once with a title stays hidden and the same. Initials stay. Numbers
written with other separators, and addresses with other capitals, are the same
value and get the same surrogate, each written as the old one was. All values
of the corpus are checked against each other: no two get the same surrogate,
and none gets a value that really occurs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.shared import cut_lineage, text_hash, whole_rows

_FEMALE = "Mrs|Ms|Miss|Lady|Frau|Madame|Mme|Mademoiselle|Mlle|[Ss]eñora|Sra|Doña|[Dd]octora|Dra|госпожа|κυρία"
_MALE = "Mr|Sir|Lord|Herrn?|Monsieur|[Ss]eñor|Sr|господин|κύριος"
_EITHER = "Mx|Dr|Doctor|Doktor|Docteur|Prof|Professor|Professeur|Profesora?|доктор|профессор|Δρ"
_TITLE = rf"(?:{_FEMALE}|{_MALE}|{_EITHER})"

# Each pattern starts only where its kind can start, so that long words take linear time.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.){1,126}[A-Za-z]{2,24}(?![A-Za-z])",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "card": r"(?<!\d)\d{4}(?:\d{12}|(?:[ -]\d{4}){3})(?!\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)\d{3}-\d{3}-\d{4}(?!\d)",
    "number": r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "name": rf"(?=\p{{Lu}})(?<=(?<!\p{{L}}){_TITLE}\.?\x20)(?!{_TITLE}(?!\p{{L}}))(?:\p{{Lu}}\.\x20){{0,3}}\p{{Lu}}\p{{L}}++(?:(?:\x20\p{{Lu}}\.)?[ -]\p{{Lu}}\p{{L}}++){{0,2}}",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# All titles before a name; the search starts only at the first of them.
_TITLES = rf"(?<!\p{{L}})(?={_TITLE}\.?\x20)(?<!(?<!\p{{L}}){_TITLE}\.?\x20)(?:{_TITLE}\.?\x20)++$"
_INITIAL = r"^\p{Lu}\.$"
# Calling codes of countries have one, two or three digits.
_CALLING_CODE = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_CAPITALISED = r"(?<!\p{L})\p{Lu}\p{L}++"
_DRAWS_A_LENGTH = 4

# Syllables of made-up names by script: consonants, vowels, and endings for women and men.
_SCRIPTS = [
    (r"\p{IsCyrillic}", "бвгдзклмнпрст", "аеиоу", "на", "ов"),
    (r"\p{IsGreek}", "βγδκλμνπρστφχ", "αειου", "να", "ος"),
    (r"", "bdfgklmnprstv", "aeiou", "na", "ron"),
]


@dataclass(frozen=True)
class _Draw:
    """Numbers that follow from a seed."""

    seed: Column

    def below(self, most: int, place: Column) -> Column:
        return F.pmod(F.xxhash64(self.seed, place), F.lit(most)).cast("int")


def _same_form(value: Column, draw: _Draw) -> Column:
    """Another character of the same class in each place: digits, capitals and small letters."""

    def other(char: Column, place: Column) -> Column:
        return (F.when(char.rlike("^[0-9]$"), draw.below(10, place).cast("string"))
                .when(char.rlike("^[A-Z]$"), F.char(draw.below(26, place) + 65))
                .when(char.rlike("^[a-z]$"), F.char(draw.below(26, place) + 97)).otherwise(char))

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _made_up_word(old: Column, gender: Column, key: str, attempt: int) -> Column:
    """A word for a name, in the script of the old one; later attempts make longer words."""
    draw = _Draw(F.sha2(F.concat_ws("\0", F.lit(key), old, F.lit(attempt)), 256))
    made = F.lit(None).cast("string")
    for script, consonants, vowels, woman, man in reversed(_SCRIPTS):
        syllables = [part for k in range(3 + attempt // _DRAWS_A_LENGTH) for part in (
            F.lit(consonants).substr(draw.below(len(consonants), F.lit(2 * k)) + 1, F.lit(1)),
            F.lit(vowels).substr(draw.below(len(vowels), F.lit(2 * k + 1)) + 1, F.lit(1)))]
        ending = F.when(gender == "female", F.lit(woman)).when(gender == "male", F.lit(man)).otherwise("")
        made = F.when(old.rlike(script or "."), F.initcap(F.concat(*syllables, ending))).otherwise(made)
    return made


def surrogate(kind: Column, value: Column, gender: Column, key: str, attempt: int) -> Column:
    """The surrogate of a value, or of one word of a name, at the given attempt.

    Short forms may run out of free values in a large corpus, so that every
    few attempts the form grows by one character.
    """
    draw = _Draw(F.sha2(F.concat_ws("\0", F.lit(key), kind, value, F.lit(attempt)), 256))
    longer = attempt // _DRAWS_A_LENGTH
    prefix = F.regexp_extract(value, rf"^(?:{_CALLING_CODE}|[A-Z]{{2}}(?=\d))?", 0)
    rest = F.concat(value.substr(F.length(prefix) + 1, F.length(value)), F.lit("0" * longer))
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (draw.below(254, i) + 1).cast("string")), ".")
    # No mail is ever delivered under the reserved ending.
    email = F.concat(_same_form(F.concat(F.lit("a" * longer), F.regexp_replace(value, r"\.[A-Za-z]+$", "")), draw), F.lit(".example"))
    return (F.when(kind == "email", email).when(kind == "address", octets)
            .when(kind == "name", _made_up_word(value, gender, key, attempt))
            .otherwise(F.concat(prefix, _same_form(rest, draw))))


def normal_form(kind: Column, value: Column) -> Column:
    """What all ways to write an e-mail address or a number have in common."""
    plain = F.concat(F.regexp_extract(value, r"^\+?", 0), F.regexp_replace(value, "[^A-Za-z0-9]", ""))
    return F.when(kind == "email", F.lower(value)).when(kind.isin("card", "phone", "number", "account"), plain).otherwise(value)


def as_written(kind: Column, made: Column, form: Column) -> Column:
    """The surrogate of a normal form, written as ``form`` is: with its separators or its capitals."""
    signs = F.regexp_replace(made, "[^A-Za-z0-9]", "")

    def places(upto: Column) -> Column:
        return F.length(F.regexp_replace(upto, "[^A-Za-z0-9]", ""))

    filled = F.concat(F.array_join(F.transform(F.split(form, ""), lambda char, i: F.when(
        char.rlike("[A-Za-z0-9]"), signs.substr(places(form.substr(F.lit(1), i + 1)), F.lit(1))).otherwise(char)), ""),
        signs.substr(places(form) + 1, F.length(signs)))
    cased = F.array_join(F.transform(F.split(made, ""), lambda char, i: F.when(
        (i < F.length(made) - len(".example")) & form.substr(i + 1, F.lit(1)).rlike("[A-Z]"), F.upper(char)).otherwise(char)), "")
    return F.when(kind == "email", cased).when(kind.isin("card", "phone", "number", "account"), filled).otherwise(made)


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and a ``surrogate`` that no other value has, for distinct kinds and values.

    Values that draw the same surrogate, or one that occurs as a value, draw
    again; of equal draws the first value keeps it.
    """
    open_ = values = cut_lineage(values)
    settled = None
    attempt = 0
    while True:
        drawn = open_.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), F.col("gender"), key, attempt))
        taken = values.select("kind", F.col("value").alias("surrogate"))
        if settled is not None:
            taken = taken.unionByName(settled.select("kind", "surrogate"))
        first = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("value")) == 1
        free = drawn.withColumn("first", first).join(taken.distinct().withColumn("taken", F.lit(True)), ["kind", "surrogate"], "left")
        checked = cut_lineage(free.withColumn("fits", F.col("first") & F.col("taken").isNull()).drop("first", "taken"))
        done = checked.where("fits").select("kind", "value", "surrogate")
        settled = done if settled is None else settled.unionByName(done)
        open_ = checked.where("not fits").select("kind", "value", "gender")
        if open_.isEmpty():
            return settled
        attempt += 1


def _known_name(word: Column, names: Column) -> Column:
    """The surrogate of a capitalised word that is a name in its document, else NULL."""
    found = F.try_element_at(names, F.initcap(word))
    return F.when(word == F.upper(word), F.upper(found)).otherwise(found)


def _with_known_names(text: Column, names: Column) -> Column:
    """A text with surrogates for all capitalised words that are names in its document."""
    words = F.regexp_extract_all(text, F.lit(_CAPITALISED), F.lit(0))
    return F.array_join(F.zip_with(F.split(text, _CAPITALISED, -1), words, lambda between, word: F.concat(
        between, F.coalesce(_known_name(word, names), word, F.lit("")))), "")


def replace_personal_data(docs: DataFrame, key: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced``.

    NULL, empty and clean texts stay as they are. ``n_replaced`` counts values
    found by their form or title, and each further word that repeats a name. Rows that repeat id and text
    are treated alike. A column named ``n_replaced`` is replaced.
    """
    value, before = F.col("m.value"), F.col("m.before")
    kind = F.coalesce(*[F.when(value.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items() if k != "name"], F.lit("name"))
    titled = rf"\.?\x20(?:(?:{_EITHER})\.?\x20)*$"
    gender = (F.when(kind != "name", F.lit("")).when(before.rlike(rf"(?<!\p{{L}})(?:{_FEMALE}){titled}"), F.lit("female"))
              .when(before.rlike(rf"(?<!\p{{L}})(?:{_MALE}){titled}"), F.lit("male")))
    matches = F.arrays_zip(F.regexp_extract_all(F.col(text), F.lit(_ANY), F.lit(0)).alias("value"),
                           F.transform(F.split(F.col(text), _ANY, -1), lambda x: F.regexp_extract(x, _TITLES, 0)).alias("before"))
    found = docs.where(F.col(text).rlike(_ANY)).select(
        F.col(id).alias("_id"), text_hash(text).alias("_hash"), F.posexplode(matches).alias("i", "m"))
    parts = F.when(F.col("kind") == "name", F.regexp_extract_all("value", F.lit("[^ -]+[ -]?"), F.lit(0))).otherwise(F.array("value"))
    split = (found.where(value.isNotNull()).select("_id", "_hash", "i", value.alias("value"), kind.alias("kind"), gender.alias("gender"))
             .select("_id", "_hash", "i", "kind", "gender", (F.size(parts) > 1).alias("several"), F.posexplode(parts).alias("j", "part")))
    word, is_name = F.rtrim("part", F.lit(" -")), F.col("kind") == "name"
    initial = is_name & word.rlike(_INITIAL)
    # A Latin surname doesn't tell the gender; a first name does, and so do surnames in other scripts.
    telling = F.col("several") & (F.col("j") == 0) | ~word.rlike(r"^\p{IsLatin}")
    hits = cut_lineage(split.select(
        "_id", "_hash", "i", "j", "kind", F.when(is_name, F.initcap(word)).otherwise(normal_form(F.col("kind"), word)).alias("value"), word.alias("form"),
        F.when(telling, F.col("gender")).alias("gender"), (is_name & (word == F.upper(word)) & ~initial).alias("capitals"), initial.alias("initial"),
        F.regexp_extract("part", "[ -]$", 0).alias("after")).distinct())
    told = F.when(F.min("gender") == F.max("gender"), F.min("gender")).otherwise("")
    surrogates = assign_surrogates(hits.where("not initial").groupBy("kind", "value").agg(told.alias("gender")), key)
    written = as_written(F.col("kind"), F.col("surrogate"), F.col("form"))
    new = F.concat(F.when(F.col("initial"), F.col("form")).when(F.col("capitals"), F.upper("surrogate")).otherwise(written), "after")
    name = F.when(is_name & ~F.col("initial"), F.struct("value", "surrogate"))
    placed = (hits.join(surrogates, ["kind", "value"], "left").select("_id", "_hash", "i", "j", new.alias("new"), name.alias("name"))
              .repartition("_id", "_hash").groupBy("_id", "_hash", "i")
              .agg(F.array_join(F.array_sort(F.collect_list(F.struct("j", "new")))["new"], "").alias("surrogate"), F.collect_set("name").alias("names"))
              .groupBy("_id", "_hash").agg(F.array_sort(F.collect_list(F.struct("i", "surrogate"))).alias("_new"),
                                           F.map_from_entries(F.array_distinct(F.flatten(F.collect_list("names")))).alias("_names")))

    names = [c for c in docs.columns if c.lower() != "n_replaced"]
    joined = whole_rows(docs, text).alias("d").join(
        placed.alias("p"), F.col(f"d.row.`{id}`").eqNullSafe(F.col("p._id")) & (F.col("d._hash") == F.col("p._hash")), "left")
    own = F.col(f"d.row.`{text}`")
    gaps, named = F.split(own, _ANY, -1), F.size("_names") > 0
    kept = F.when(named, F.transform(gaps, lambda gap: _with_known_names(gap, F.col("_names")))).otherwise(gaps)
    rebuilt = F.array_join(F.zip_with(kept, F.col("_new"), lambda old, new: F.concat(old, F.coalesce(new["surrogate"], F.lit("")))), "")
    changed = F.when(F.col("_new").isNull(), own).otherwise(rebuilt)
    words = F.flatten(F.transform(gaps, lambda gap: F.regexp_extract_all(gap, F.lit(_CAPITALISED), F.lit(0))))
    again = F.when(named, F.size(F.filter(words, lambda word: _known_name(word, F.col("_names")).isNotNull()))).otherwise(0)
    return joined.select(*[changed.alias(c) if c == text else F.col(f"d.row.`{c}`") for c in names],
                         F.when(F.col("_new").isNull(), 0).otherwise(F.size("_new") + again).alias("n_replaced"))
