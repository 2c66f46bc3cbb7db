"""Replacement of personal data and secrets by consistent surrogates, in Spark SQL alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.session import fresh_folder

# Titles before a person's name in several languages, and the gender they tell.
TITLES = {"man": "Mr|Herr|Monsieur|Señor|Signor|Господин", "woman": "Mrs|Ms|Miss|Frau|Madame|Señora|Signora|Госпожа", "": "Dr|Prof"}
TITLE = rf"(?:(?:{'|'.join(TITLES.values())})\.? )+"
PERSON = rf"(?<!\p{{L}}){TITLE}\p{{Lu}}\p{{Ll}}+(?:[ \-]\p{{Lu}}\p{{Ll}}+)?"
# One pattern per kind; alternatives are tried in this order.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+\-])[\p{L}\p{N}._%+\-]++@[\p{L}\p{N}\-]+(?:\.[\p{L}\p{N}\-]+)+",
    "phone": r"(?<![\w+])\+\d{1,3}[ .\-]?\(?\d{1,4}\)?(?:[ .\-]?\d{2,4}){2,4}(?!\d)|(?<![\w(])\(\d{3}\) ?\d{3}[.\-]\d{4}(?!\d)|(?<![\w.\-])\d{3}[.\-]\d{3}[.\-]\d{4}(?![\d\-])"
             r"|(?<![\w.,\-+])0\d(?:[ .\-]\d{2}){4}(?![\w\-]|[.,]\d)|(?<![\w.,\-+])\(?0\d{2,4}\)?[ /\-]\d{5,8}(?![\w\-]|[.,]\d)",
    "secret": r"(?<![\p{L}\p{N}])(?=[0-9]*[a-fA-F])(?=[a-fA-F]*[0-9])[0-9a-fA-F]{32,128}(?![\p{L}\p{N}])|(?<![\p{L}\p{N}])(?:AKIA|ghp_|sk-)[A-Za-z0-9]{16,}",
    "account": r"(?<![\p{L}\p{N}.\-])\d{4}(?:[ \-]?\d{4}){2}[ \-]?\d{1,7}(?![\p{L}\p{N}])|(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "id": r"(?<![\w\-])\d{3}-\d{2}-\d{4}(?![\w\-])",
    "address": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "network": r"(?<![\w:.])(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}(?![\w:])|(?<![\w:.])(?=[0-9a-fA-F:]*\d)(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){1,6}(?![\w:])",
}
PATTERN = "|".join(KINDS.values())
# No pattern fits a text without a digit, an at sign or one of these words.
MARKS = [*"|".join(TITLES.values()).split("|"), "AKIA", "ghp_", "sk-"]
# Per script: a character class, 16 vowels, 16 consonants, and the last letter of a man's and a woman's name.
SCRIPTS = {
    "Cyrillic": (r"\p{IsCyrillic}", "аеиоуаеиоуаеиоуа", "бвгдзклмнпрстфхч", "н", "а"),
    "Greek": (r"\p{IsGreek}", "αεηιοαεηιοαεηιοα", "βγδζκλμνπρστφχψθ", "ν", "α"),
    "Latin": (r"\p{L}", "aeiouaeiouaeioua", "bcdfghjklmnprstv", "n", "a"),
}


def _kind(value: Column) -> Column:
    """The kind of a found value: a name if it is a word, else the first kind whose pattern fits all of it."""
    found = F.when(value.rlike(r"^\p{L}+$"), "name")
    for kind, pattern in KINDS.items():
        found = found.when(value.rlike(f"^(?:{pattern})$"), kind)
    return found.otherwise("account")


def _swap(text: str, at: str) -> str:
    """SQL that replaces each letter and digit of `text` by another of its script, case and sort, drawn from `noise`."""
    draw = f"instr('0123456789abcdef', substr(noise, pmod(i + {at}, 128) + 1, 1))"
    letter = "CASE" + "".join(
        f" WHEN c rlike '{cls}' THEN if(translate(lower(c), 'aeiouyáàâäãåéèêëíìîïóòôöõúùûüаеиоуыэюяαεηιουω', '') = '', substr('{vowels}', {draw}, 1), substr('{others}', {draw}, 1))"
        for cls, vowels, others, *_ in SCRIPTS.values()).replace("\\", "\\\\") + " ELSE c END"
    return (f"array_join(transform(split({text}, ''), (c, i) -> CASE WHEN c BETWEEN '0' AND '9' THEN substr('0123456789012345', {draw}, 1)"
            f" WHEN c = upper(c) THEN upper({letter}) ELSE {letter} END), '')")


def _surrogate() -> str:
    """SQL for the replacement of `value` of sort `kind`, from the hex digits in `noise`."""
    ending = "CASE" + "".join(f" WHEN value rlike '{cls}' THEN element_at(map('man', '{man}', 'woman', '{woman}', '', ''), gender)" for cls, _, _, man, woman in SCRIPTS.values()).replace("\\", "\\\\") + " ELSE '' END"
    octets = ", ".join(f"conv(substr(noise, {k}, 2), 16, 10)" for k in (3, 5, 7))
    return f"""CASE kind
        WHEN 'email' THEN concat({_swap("substring_index(value, '@', 1)", '0')}, '@m', substr(noise, 90, 8), '.example.com')
        WHEN 'phone' THEN concat(lead, {_swap("substr(value, length(lead) + 1)", '0')})
        WHEN 'address' THEN concat_ws('.', 1 + pmod(conv(substr(noise, 1, 2), 16, 10), 223), {octets})
        WHEN 'name' THEN concat({_swap('value', '0')}, {ending})
        WHEN 'network' THEN concat_ws(':', '2001', 'db8', transform(sequence(0, 5), i -> substr(noise, 4 * i + 1, 4)))
        WHEN 'secret' THEN if(value rlike '^[0-9a-fA-F]+$', if(value = upper(value), upper(substr(repeat(noise, 2), 1, length(value))), substr(repeat(noise, 2), 1, length(value))),
                              concat(lead, {_swap("substr(value, length(lead) + 1)", '0')}))
        ELSE {_swap('value', '0')} END"""


def _proposals(values: DataFrame, key: str, attempt: int) -> DataFrame:
    """value and a surrogate for it, drawn from a hash of key, kind, value and attempt."""
    parts = (values.withColumn("lead", F.when(F.col("kind") == "phone", F.regexp_extract("value", r"^\+\d{1,3}|^\(?0", 0))
                               .otherwise(F.regexp_extract("value", "^(AKIA|ghp_|sk-)", 0)))
             .withColumn("noise", F.sha2(F.concat_ws("\x01", F.lit(key), "kind", "value", F.lit(str(attempt))), 512)))
    return parts.selectExpr("value", "kind", f"{_surrogate()} as surrogate")


def assign_surrogates(values: DataFrame, key: str, max_attempts: int = 50) -> DataFrame:
    """One surrogate per distinct value (value, kind, gender); different values never share one.

    A surrogate that equals an original value or one already given is drawn again with the next
    attempt number.  Nearly all values settle at once, so later rounds are tiny.  Each round is
    written below the shared folder.
    """
    spark, folder = values.sparkSession, fresh_folder(values.sparkSession, "surrogates")
    values.write.parquet(f"{folder}/values")
    values = spark.read.parquet(f"{folder}/values")
    taken, left, done = values.select(F.col("value").alias("surrogate")), values, []
    for attempt in range(max_attempts):
        drawn = _proposals(left, key, attempt)
        best = drawn.groupBy("surrogate").agg(F.min("value").alias("value")).join(taken, "surrogate", "left_anti")
        best.select("value", "surrogate").write.parquet(f"{folder}/{attempt}")
        done.append(f"{folder}/{attempt}")
        settled = spark.read.parquet(*done)
        left = values.join(settled, "value", "left_anti")
        if left.isEmpty():
            return settled
        taken = values.select(F.col("value").alias("surrogate")).union(settled.select("surrogate"))
    raise RuntimeError(f"some values still collide after {max_attempts} attempts")


def _people() -> Column:
    """word and gender for every part of the names in the column people."""
    words = f"split(regexp_replace(person, r'{TITLE}', ''), '[ -]')"
    gender = "CASE" + "".join(rf" WHEN person rlike r'(?<!\p{{L}})(?:{TITLES[kind]})[. ]' THEN '{kind}'" for kind in ("woman", "man")) + " ELSE '' END"
    return F.expr(f"flatten(transform(people, person -> transform({words}, word -> named_struct('word', word, 'gender', {gender}))))")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """docs with e-mail and network addresses, phone, account and identity numbers, secrets and people's names replaced.

    A name is known by a title before it.  Its parts are then replaced everywhere in that document, so a later
    mention without the title or by the family name alone still means the same person.  The same value gets the
    same surrogate in every document, different values different ones, and another key gives others.  Surrogates keep the
    kind, length, punctuation, case and script; names also keep the gender that their titles tell, if it is always the
    same; e-mail and IPv6 addresses move to reserved ranges.  The new column replaced counts the values of a row and
    replaces one of that name; other columns stay.  Only rows with such values are shuffled.  A null text stays
    null, and repeated rows stay repeated.  Names that no title ever precedes in their document are not found.
    """
    names = [c for c in docs.columns if c != "replaced"]
    marked = F.col("text").rlike("[0-9@]")
    for mark in MARKS:
        marked = marked | F.contains("text", F.lit(mark))
    marked = F.coalesce(marked, F.lit(False))
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in names if c != "text"]).alias("row"))
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "personal-data")
    names_in = F.concat(F.lit(r"|(?<![\p{L}\p{N}])(?:"), F.array_join(F.array_distinct("named.word"), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    (rows.filter(marked).withColumn("people", F.regexp_extract_all("text", F.lit(PERSON), F.lit(0))).withColumn("named", _people())
     .withColumn("pattern", F.concat(F.lit(PATTERN), F.when(F.size("named") > 0, names_in).otherwise("")))
     .withColumn("found", F.when(F.size("named") > 0, F.regexp_extract_all("text", "pattern", F.lit(0))).otherwise(F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))))
     .withColumn("between", F.when(F.size("named") > 0, F.expr("split(text, pattern, -1)")).when(F.size("found") > 0, F.split("text", PATTERN, -1)))
     .drop("people", "pattern").write.parquet(f"{folder}/found"))
    searched = spark.read.parquet(f"{folder}/found")
    some = searched.filter(F.size("found") > 0).withColumns({"one": F.xxhash64("text"), "two": F.hash("text")})
    genders = (some.select(F.explode("named").alias("name")).groupBy(F.col("name.word").alias("value"))
               .agg(F.when(F.min("name.gender") == F.max("name.gender"), F.min("name.gender")).otherwise("").alias("gender")))
    values = (some.select(F.explode("found").alias("value")).distinct().withColumn("kind", _kind(F.col("value")))
              .join(genders, "value", "left").withColumn("gender", F.coalesce("gender", F.lit(""))))
    surrogates = assign_surrogates(values, key)
    places = some.select("one", "two", F.posexplode("found").alias("at", "value")).distinct().join(surrogates, "value")
    new = places.groupBy("one", "two").agg(F.array_sort(F.collect_list(F.struct("at", "surrogate"))).alias("new"))
    rebuilt = (some.join(new, ["one", "two"])
               .withColumn("text", F.expr("array_join(zip_with(between, new, (a, b) -> concat(a, coalesce(b.surrogate, ''))), '')")))

    def columns(count: Column) -> list[Column]:
        return [F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in names] + [count.alias("replaced")]

    plain = rows.filter(~marked).union(searched.filter(F.size("found") == 0).select("text", "row"))
    return plain.select(*columns(F.lit(0))).union(rebuilt.select(*columns(F.size("found"))))
