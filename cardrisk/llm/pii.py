"""Replace personal data by surrogates of the same kind.

Emails, IPv4 addresses, payment card and phone numbers and names after a title
are detected. Each distinct entity gets one surrogate, derived from a secret key,
that keeps its type, format, script and (for names) gender. References stay linked
in all texts, however they are written: surrogates are drawn for the digits of a
number, the lower-case email, the family name, and the first name within a family,
and then written in the format of the original. Surrogates are checked
against each other and against all real entities; where two collide, they are
drawn again until all differ. Each new draw is from a larger supply, as names and
emails, and after some draws numbers too, get longer. Only IPv4 addresses cannot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardrisk.llm.spans import parts
from cardrisk.session import ensure_checkpoint_dir

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
CARD = r"(?<![\w-])(?:\d{13,19}|\d{4}(?:-\d{4}){2}-\d{1,7}|\d{4}(?: \d{4}){2} \d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}(?![\d-])|(?<![\w+])\+\d{8,15}(?!\d)"
#: Titles by gender, in English, German, French, Spanish and Russian.
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Господин")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа")
NAME = rf"(?<!\p{{L}})(?:{'|'.join(MALE_TITLES + FEMALE_TITLES)})\.?\x20+\p{{Lu}}[\p{{L}}'-]+(?:\x20\p{{Lu}}[\p{{L}}'-]+)?"
ANY = "|".join((EMAIL, IP, CARD, PHONE, NAME))
#: Every entity holds one of these, which are quicker to look for.
HINT = rf"@|\d[\d .()-]{{5}}|\d\.\d|(?:{'|'.join(MALE_TITLES + FEMALE_TITLES)})\.?\x20"
#: Scripts other than Latin, and their first names by gender and syllables for family names.
SCRIPTS = {"cyrillic": "Cyrillic", "greek": "Greek", "armenian": "Armenian"}
FIRST_NAMES = {
    ("latin", "male"): ("Adam", "Daniel", "David", "Felix", "Leon", "Lucas", "Martin", "Oscar", "Paul", "Simon"),
    ("latin", "female"): ("Alice", "Anna", "Clara", "Diana", "Emma", "Julia", "Laura", "Maria", "Nina", "Sara"),
    ("cyrillic", "male"): ("Антон", "Борис", "Виктор", "Денис", "Иван", "Максим", "Олег", "Павел", "Роман", "Юрий"),
    ("cyrillic", "female"): ("Алла", "Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"),
    ("greek", "male"): ("Ανδρέας", "Γιώργος", "Κώστας", "Νίκος", "Πέτρος"),
    ("greek", "female"): ("Άννα", "Ελένη", "Κατερίνα", "Μαρία", "Σοφία"),
    ("armenian", "male"): ("Արամ", "Արմեն", "Գոռ", "Հայկ", "Տիգրան"),
    ("armenian", "female"): ("Անի", "Աննա", "Լիլիթ", "Մարիամ", "Նարե"),
}
SYLLABLES = {
    "latin": ("bar", "del", "fen", "gor", "hal", "kin", "lam", "mor", "nel", "ost", "par", "ros", "sel", "tam", "ver", "wil"),
    "cyrillic": ("бар", "вал", "гор", "дем", "зор", "кал", "лаз", "мир", "нов", "ор", "пет", "рад", "сав", "тар", "фед", "чер"),
    "greek": ("βαρ", "γαλ", "δημ", "θεο", "καλ", "λαμ", "μαν", "νικ", "παν", "ραλ", "σταθ", "τασ", "φιλ", "χαρ", "ψαλ", "ζαχ"),
    "armenian": ("բաղ", "գալ", "դավ", "զոր", "թոր", "լաս", "խաչ", "կար", "հով", "մար", "նար", "պետ", "սար", "վարդ", "տեր", "փայ"),
}

#: Title, first name (if there are two names), family name and a possessive ending.
_NAME_PARTS = r"^(\p{L}+\.?\x20+)(?:(\p{Lu}[\p{L}'-]+)\x20)?(\p{Lu}[\p{L}'-]*?)('s|'|)$"
#: International dialling codes.
_COUNTRY = r"^(\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|)"
#: Numbers are drawn again this often before they get longer.
_SAME_LENGTH = 3


def _kind(entity: Column) -> Column:
    return (F.when(entity.contains("@"), "email").when(entity.rlike(f"^(?:{IP})$"), "ip").when(entity.rlike(f"^(?:{CARD})$"), "card")
            .when(entity.rlike(r"^\p{L}"), "name").otherwise("phone"))


def _draw(seed: Column, place: Column | int, below: int) -> Column:
    """A number from 0 to ``below`` - 1 for each place, fixed by the seed."""
    return F.pmod(F.xxhash64(seed, F.lit(place) if isinstance(place, int) else place), F.lit(below)).cast("int")


def _same_format(text: Column, seed: Column) -> Column:
    """Every digit and letter replaced by another of its kind; all else stays."""

    def other(c: Column, i: Column) -> Column:
        def pick(alphabet: str) -> Column:
            return F.substring(F.lit(alphabet), _draw(seed, i, len(alphabet)) + 1, F.lit(1))

        return (F.when(c.rlike("[0-9]"), pick("0123456789")).when(c.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz"))
                .when(c.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).otherwise(c))

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _luhn(digits: Column) -> Column:
    """The Luhn sum of a string of digits, modulo 10."""
    values = F.transform(F.reverse(F.split(digits, "")), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        F.when(c.cast("int") > 4, c.cast("int") * 2 - 9).otherwise(c.cast("int") * 2)))
    return F.aggregate(values, F.lit(0), lambda s, v: s + v) % 10


def _with_forms(entities: DataFrame) -> DataFrame:
    """Add ``kind``, ``_form`` (what the entity refers to, however it is written) and ``_first``
    (for a first name: gender, first and family name; else the same as ``_form``)."""
    entity, kind = F.col("entity"), F.col("kind")
    first, family = (F.lower(F.regexp_extract(entity, _NAME_PARTS, i)) for i in (2, 3))
    gender = F.when(F.regexp_extract(entity, r"^(\p{L}+)", 1).isin(*MALE_TITLES), "m").otherwise("f")
    form = (F.when(kind == "email", F.lower(entity)).when(kind == "ip", F.regexp_replace(entity, r"\b0+(?=\d)", ""))
            .when(kind == "name", family).otherwise(F.regexp_replace(entity, r"[^\d+]", "")))
    return entities.withColumn("kind", _kind(entity)).withColumn("_form", form).withColumn("_first", F.when(
        (kind == "name") & (first != ""), F.concat_ws(" ", gender, first, family)).otherwise(F.col("_form")))


def _surrogate(form: Column, kind: Column, seed: Column, attempt: int) -> Column:
    letters = _same_format(F.lit("x" * attempt), F.concat(seed, F.lit("more")))
    digits = _same_format(F.lit("0" * max(0, attempt - _SAME_LENGTH)), F.concat(seed, F.lit("more")))
    # Emails keep their top-level domain, phone numbers their country code, cards their first digit.
    local = _same_format(F.regexp_extract(form, r"^(.*)(\.[a-z]+)$", 1), seed)
    email = F.concat(F.replace(local, F.lit("@"), F.concat(letters, F.lit("@"))), F.regexp_extract(form, r"(\.[a-z]+)$", 1))
    ip = F.array_join(F.transform(F.split(form, r"\."), lambda _, i: (_draw(seed, i, 254) + 1).cast("string")), ".")
    country = F.regexp_extract(form, _COUNTRY, 1)
    phone = F.concat(country, _same_format(F.substring(form, F.length(country) + 1, F.length(form)), seed), digits)
    body = F.concat(F.substring(form, 1, 1), _same_format(F.substring(form, F.lit(2), F.length(form) - 2), seed), digits)
    zero = _luhn(F.concat(body, F.lit("0")))
    # A valid card number gets a valid surrogate, an invalid one an invalid surrogate.
    card = F.concat(body, ((10 - zero + F.when(_luhn(form) == 0, 0).otherwise(1 + _draw(seed, -1, 9))) % 10).cast("string"))

    def pick(words: tuple[str, ...], place: int) -> Column:
        return F.get(F.array(*[F.lit(w) for w in words]), _draw(seed, place, len(words)))

    def family(script: str, syllables: int) -> Column:
        return F.concat(F.lit(""), *[pick(SYLLABLES[script], i) for i in range(100, 100 + syllables)])

    def first(script: str) -> Column:
        given = F.when(form.startswith("m "), pick(FIRST_NAMES[script, "male"], 9)).otherwise(pick(FIRST_NAMES[script, "female"], 9))
        # First names differ within a family only, so the family is part of what must differ.
        return F.concat(F.lower(given), family(script, attempt), F.regexp_extract(form, r"(\x20[^\x20]+)$", 1))

    names = F.when(kind == "first", first("latin")).otherwise(family("latin", 4 + attempt))
    for script, letters in SCRIPTS.items():
        names = F.when(form.rlike(rf"\p{{Is{letters}}}"), F.when(kind == "first", first(script)).otherwise(family(script, 4 + attempt))).otherwise(names)
    return F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "card", card).when(kind == "phone", phone).otherwise(names)


def _draw_distinct(forms: DataFrame, key: str) -> DataFrame:
    """(form, surrogate) for distinct rows of (form, kind); no surrogate equals another or a real form."""
    open_ = forms.checkpoint()
    real = open_.select(F.regexp_replace("form", "^[mf] ", "").alias("surrogate")).distinct()
    done, attempt = None, 0
    while True:
        seed = F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(str(attempt)), "kind", "form"), 256)
        drawn = open_.withColumn("surrogate", _surrogate(F.col("form"), F.col("kind"), seed, attempt))
        # Of forms that draw the same, the first keeps it; one that is taken already is no one's.
        first = F.row_number().over(Window.partitionBy("surrogate").orderBy("form")) == 1
        taken = real if done is None else real.union(done.select("surrogate"))
        free = drawn.join(taken.withColumn("_taken", F.lit(True)), "surrogate", "left")
        free = free.withColumn("_good", first & F.col("_taken").isNull()).select("form", "kind", "surrogate", "_good").checkpoint()
        good = free.filter("_good").select("form", "surrogate")
        done = good if done is None else done.union(good)
        open_ = free.filter(~F.col("_good")).select("form", "kind")
        if open_.isEmpty():
            return done
        attempt += 1


def _written_like(entity: Column, kind: Column, new: Column, new_first: Column) -> Column:
    """The surrogates of an entity's forms in the format of the entity."""

    def number() -> Column:
        digits = F.regexp_replace(new, r"\D", "")

        def count(text: Column) -> Column:
            return F.length(F.regexp_replace(text, r"\D", ""))

        filled = F.transform(F.split(entity, ""), lambda c, i: F.when(
            c.rlike("[0-9]"), F.substring(digits, count(F.substring(entity, F.lit(1), i + 1)), F.lit(1))).otherwise(c))
        return F.concat(F.array_join(filled, ""), F.substring(digits, count(entity) + 1, F.length(digits)))

    def cased(part: int) -> Column:
        old = F.substring_index(entity, "@", part)
        return F.array_join(F.transform(F.split(F.substring_index(new, "@", part), ""), lambda c, i: F.when(
            F.substring(old, i + 1, F.lit(1)).rlike("[A-Z]"), F.upper(c)).otherwise(c)), "")

    def name(part: int, surrogate: Column) -> Column:
        old = F.regexp_extract(entity, _NAME_PARTS, part)
        return F.when((F.length(old) > 1) & (old == F.upper(old)), F.upper(surrogate)).otherwise(F.initcap(surrogate))

    title, first, ending = (F.regexp_extract(entity, _NAME_PARTS, i) for i in (1, 2, 4))
    given = F.when(first != "", F.concat(name(2, F.substring_index(new_first, " ", 1)), F.lit(" "))).otherwise("")
    return (F.when(kind == "email", F.concat(cased(1), F.lit("@"), cased(-1))).when(kind == "ip", new)
            .when(kind == "name", F.concat(title, given, name(3, new), ending)).otherwise(number()))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(entity, kind, surrogate) for the distinct values of ``entity``. Entities that differ only in how
    they are written get the same surrogate, each in its own format; no other two are equal, and none is real."""
    ensure_checkpoint_dir(entities.sparkSession)
    known = _with_forms(entities.select("entity").distinct()).checkpoint()
    firsts = known.filter(F.col("_first") != F.col("_form")).select(F.col("_first").alias("form"), F.lit("first").alias("kind"))
    drawn = _draw_distinct(known.select(F.col("_form").alias("form"), "kind").union(firsts).distinct(), key)
    whole = known.join(drawn.select(F.col("form").alias("_form"), F.col("surrogate").alias("_new")), "_form")
    whole = whole.join(drawn.select(F.col("form").alias("_first"), F.col("surrogate").alias("_new_first")), "_first")
    return whole.select("entity", "kind", _written_like(*map(F.col, ("entity", "kind", "_new", "_new_first"))).alias("surrogate"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` and add ``n_replaced``, the number of places replaced.

    Every row is returned with its other columns; texts without personal data, null and empty
    ones stay as they are with ``n_replaced`` 0. Equal texts are rewritten alike. An existing
    column ``n_replaced`` is replaced. ``key`` decides the surrogates; keep it secret.
    Texts with personal data are written to the shared folder once, cut at the places to replace.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop("n_replaced")
    holds = F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(ANY), F.lit(False))
    # Only texts with personal data are moved. They are known by a hash, as rows need have no key.
    found = docs.filter(holds).select(F.struct(*docs.columns).alias("row"), F.sha2("text", 256).alias("hash"), parts(F.col("text"), ANY).alias("parts")).checkpoint()
    places = found.dropDuplicates(["hash"]).select("hash", F.posexplode("parts").alias("at", "entity")).filter(F.col("at") % 2 == 1)
    surrogates = assign_surrogates(places, key).select("entity", "surrogate").checkpoint()  # so that the join can split a very common entity
    new = places.join(surrogates, "entity").groupBy("hash").agg(F.array_sort(F.collect_list(F.struct("at", "surrogate"))).alias("new"))
    text = F.array_join(F.transform("parts", lambda p, i: F.when(
        i % 2 == 1, F.get("new", F.floor(i / 2).cast("int"))["surrogate"]).otherwise(p)), "")
    changed = found.join(new, "hash").select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns], F.size("new").alias("n_replaced"))
    return docs.filter(~holds).withColumn("n_replaced", F.lit(0)).unionByName(changed)
