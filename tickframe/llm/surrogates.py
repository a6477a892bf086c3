"""Replace private data in texts by keyed surrogates of the same kind.

The same entity gets the same surrogate everywhere, in whatever format it is
written; different entities never share one. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.tables import free_name, written

#: Frequent given names in English, German, French, Spanish and Russian by script
#: and gender, both to find people and to rename them.
GIVEN_NAMES = {
    ("latin", "f"): (
        "Anna Maria Laura Julia Sarah Emma Sophie Elena Lucia Claire Alice Emily Hannah Carmen Ingrid Helen Susan Linda Karen Nancy"
        " Mary Patricia Jennifer Elizabeth Barbara Jessica Margaret Lisa Betty Sandra Ashley Kimberly Donna Michelle Carol Amanda Melissa"
        " Deborah Stephanie Rebecca Olivia Isabella Charlotte Amelia Sabine Petra Monika Ursula Katharina Marie Camille Isabelle Nathalie"
        " Catherine Pilar Dolores Teresa Cristina Marta"
    ).split(),
    ("latin", "m"): (
        "John Peter Michael David Thomas Daniel Paul Martin Robert James William Carlos Miguel Pierre Jean Hans Klaus Stefan George Richard"
        " Joseph Charles Christopher Matthew Anthony Steven Andrew Joshua Kenneth Kevin Brian Edward Ronald Timothy Jason Jeffrey Ryan Jacob"
        " Oliver Benjamin Samuel Alexander Wolfgang Andreas Matthias Markus Philippe Nicolas Laurent Antoine Manuel Francisco Antonio Javier"
        " Alejandro Fernando Pablo Diego Luis"
    ).split(),
    ("cyrillic", "f"): "Анна Мария Елена Ольга Татьяна Наталья Ирина Светлана Екатерина Юлия Людмила Галина Марина Анастасия Дарья Ксения Виктория Полина".split(),
    ("cyrillic", "m"): "Иван Дмитрий Сергей Алексей Андрей Михаил Николай Владимир Павел Юрий Александр Виктор Игорь Олег Максим Антон Роман Денис".split(),
}
#: Syllables of invented surnames, and their endings.
SYLLABLES = {"latin": "bar den fel gor hal kem lin mor nes pol ras sul tam ver wes zor".split(), "cyrillic": "бар ден фел гор хал кем лин мор нес пол рас сул там вер вес зор".split()}
ENDINGS = {("latin", "f"): "er", ("latin", "m"): "er", ("cyrillic", "f"): "ова", ("cyrillic", "m"): "ов"}

_ALL_NAMES = "|".join(n for names in GIVEN_NAMES.values() for n in names)
#: Titles that tell a name from a common word.
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Herrn|Mme|Madame|Monsieur|Sr|Sra|Señor|Señora|Госпожа|Господин"
# O'Brien and Smith-Jones, but not the ending of Schmidt's.
_CAPITALISED = r"\p{Lu}\p{L}*+(?:['-](?!s(?!\p{L}))\p{L}++)*+"
_AFTER_TITLE = rf"(?=\p{{Lu}}['\p{{L}}])(?<=(?<!\p{{L}})(?:{TITLES})\.? )(?!(?:{TITLES})(?!\p{{L}}))"
_COUNTRY = r"(?:\+|00)[0-9]{1,3}[ .-]?(?:\(0\)[ .-]?)?"
#: Ways to group the digits of a phone number.
PHONES = [
    # +1 (743) 555-3824
    r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}",
    # 06 12 34 56 78, +33 6 12 34 56 78
    rf"(?:{_COUNTRY}[0-9]|0[0-9])(?:[ .-][0-9]{{2}}){{4}}",
    # 612 34 56 78, 91 123 45 67, +41 44 668 18 00
    rf"(?:{_COUNTRY})?(?:[0-9]{{3}}[ .-][0-9]{{2,3}}|[0-9]{{2}}[ .-][0-9]{{3}})(?:[ .-][0-9]{{2}}){{2}}",
    # +45 12 34 56 78
    rf"{_COUNTRY}[0-9]{{2}}(?:[ .-][0-9]{{2}}){{3}}",
    # 0171/1234567, 030 / 12 34 56
    rf"(?:{_COUNTRY}[0-9]{{2,4}}|\(?0[0-9]{{2,4}}\)?) ?/ ?(?:[0-9]{{5,8}}|[0-9]{{3,4}}[ .-][0-9]{{2,4}}|[0-9]{{2}}(?:[ .-][0-9]{{2}}){{1,3}})",
    # 555-0123
    r"(?<!-)[2-9][0-9]{2}-[0-9]{4}(?!-[0-9])",
]
#: Kind and pattern of each entity, in the order in which they are tried where a
#: word or number begins.
PATTERNS = {
    "email": r"(?<![._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "token": r"(?:[0-9a-f]{32,128}+|[0-9A-F]{32,128}+|AKIA[0-9A-Z]{16})(?![\p{L}\p{N}])",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "ip": r"(?<!\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\p{L}\p{N}]|\.[0-9])",
    "ssn": r"(?<!-)[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{L}\p{N}-])",
    "card": r"(?<!-)(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![\p{L}\p{N}])",
    "phone": rf"(?<!\+)(?:{'|'.join(PHONES)})(?![\p{{L}}\p{{N}}])",
    "person": rf"(?:(?:{_ALL_NAMES}) {_CAPITALISED}|{_AFTER_TITLE}{_CAPITALISED}(?: {_CAPITALISED})?)",
}
ANY = r"(?<![\p{L}\p{N}])(?:" + "|".join(PATTERNS.values()) + ")"


def _kind(entity: Column) -> Column:
    kind = F.lit("person")
    for name, pattern in reversed([*PATTERNS.items()][:-1]):
        kind = F.when(F.regexp_like(entity, F.lit(f"^(?:{pattern})$")), F.lit(name)).otherwise(kind)
    return kind


def _core(kind: Column, entity: Column) -> Column:
    """What two ways to write one entity have in common."""
    return F.when(kind == "email", F.lower(entity)).when(kind.isin("ip", "person"), entity).otherwise(F.regexp_replace(entity, r"[^\p{L}\p{N}]", ""))


def _is_surname(name: Column) -> Column:
    return ~name.contains(" ")


def _name_surrogate(core: Column, number) -> Column:
    """A given name of the same script and gender with an invented surname, which
    is longer after each clash; for a surname alone only that. The gender of names
    that are not listed is told by their last letter."""

    def pick(values: list[str], at: Column) -> Column:
        return F.get(F.array(*map(F.lit, values)), number(at, len(values)).cast("int"))

    def surname(script: str) -> Column:
        places = F.sequence(F.lit(1), F.least(F.lit(14), F.col("attempt") + 4))
        return F.initcap(F.array_join(F.transform(places, lambda at: pick(SYLLABLES[script], at)), ""))

    first = F.substring_index(core, " ", 1)
    alike = {(script, gender): first.rlike(r"^\p{IsCyrillic}") == F.lit(script == "cyrillic") for script, gender in GIVEN_NAMES}
    listed = unlisted = F.lit(None).cast("string")
    for (script, gender), names in GIVEN_NAMES.items():
        family = F.concat(surname(script), F.lit(ENDINGS[script, gender]))
        name = F.when(_is_surname(core), family).otherwise(F.concat(pick(names, F.lit(0)), F.lit(" "), family))
        listed = F.when(first.isin(names), name).otherwise(listed)
        unlisted = F.when(alike[script, gender] & (first.rlike("[aeаяь]$") == F.lit(gender == "f")), name).otherwise(unlisted)
    return F.coalesce(listed, unlisted)


def _surrogate(key: str) -> Column:
    """The surrogate of (kind, core, attempt): the same length and the same kinds
    of characters; reserved domains and address ranges; the same script and gender.
    After every third clash numbers get a digit more, so that a free one exists
    however many entities there are."""
    kind, core = F.col("kind"), F.col("core")
    secret = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, core, F.col("attempt").cast("string")), 256)
    # Pairs of hex digits serve as numbers from 0 to 255; longer entities reuse them.
    number = lambda at, below: F.pmod(F.conv(F.substring(secret, F.pmod(at * 2, F.lit(62)).cast("int") + 1, F.lit(4)), 16, 10).cast("long"), F.lit(below))
    pick = lambda letters, i: F.substring(F.lit(letters), number(i, len(letters)).cast("int") + 1, F.lit(1))

    def like(text: Column, hexadecimal: Column | None = None) -> Column:
        letter = lambda c, i: F.when(c.between("0", "9"), pick("0123456789", i)).when(c.between("a", "z"), pick("abcdefghijklmnopqrstuvwxyz", i)).when(c.between("A", "Z"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", i)).otherwise(c)
        return F.array_join(F.transform(F.split(text, ""), letter), "")

    digits = F.translate(secret, "abcdef", "012345")
    token = F.substring(F.concat(secret, F.reverse(secret)), F.lit(1), F.length(core))
    return (
        F.when(kind == "email", F.concat(like(F.substring_index(core, "@", 1)), F.lit("@"), F.substring(secret, 1, 8), F.lit(".example.org")))
        .when((kind == "ip") & (F.col("attempt") > 2), F.concat_ws(":", F.lit("2001:db8"), *(F.substring(secret, i, 4) for i in range(1, 25, 4))))
        .when(kind == "ip", F.concat_ws(".", F.lit("10"), *(number(F.lit(i), 256).cast("string") for i in (1, 3, 5))))
        .when(kind == "person", _name_surrogate(core, number))
        .when(kind == "token", F.when(core.rlike("^AKIA"), F.concat(F.lit("AKIA"), like(F.substring(core, 5, 16)))).when(core.rlike("[A-F]"), F.upper(token)).otherwise(token))
        .when(kind == "iban", F.concat(F.substring(core, 1, 2), like(F.substring(core, 3, 64))))
        .otherwise(F.concat(F.substring(core, 1, 1), F.substring(digits, F.lit(1), F.length(core) - 1 + (F.col("attempt") / 3).cast("int"))))
    )


def _written_like(entity: Column, kind: Column, surrogate: Column) -> Column:
    """Give a surrogate the punctuation of the entity it replaces."""
    place = lambda c, i: F.when(F.regexp_like(c, F.lit(r"[\p{L}\p{N}]")), F.substring(surrogate, F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), r"[^\p{L}\p{N}]", "")), F.lit(1))).otherwise(c)
    spelled = F.array_join(F.transform(F.split(entity, ""), place), "")
    letters = F.length(F.regexp_replace(entity, r"[^\p{L}\p{N}]", ""))
    return F.when(kind.isin("email", "ip", "person"), surrogate).otherwise(F.concat(spelled, F.substring(surrogate, letters + 1, F.lit(64))))


def _surname(name: Column) -> Column:
    return F.regexp_replace(F.substring_index(name, " ", -1), "(?:'s)?['-]*$", "")


def _whole(word: Column) -> Column:
    return F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), word, F.lit(r")(?![\p{L}\p{N}])"))


def _mentions(text: Column, surnames: Column) -> Column:
    """A pattern for ``surnames`` on their own, but for those that ``text`` also writes
    in lower case: they may be common words. Names after a title are found anyway."""
    # Parts of addresses such as anna.schmidt@ are no common words.
    common = lambda name: F.concat(F.lit(r"(?<![\p{L}\p{N}._@/-])"), F.lower(name), F.lit(r"(?![\p{L}\p{N}_@/-]|\.[\p{L}\p{N}])"))
    longest_first = F.filter(F.sort_array(F.map_keys(surnames), asc=False), lambda name: ~F.regexp_like(text, common(name)))
    return F.when(F.size(longest_first) > 0, _whole(F.array_join(longest_first, "|")))


def _new_surname(surnames: Column, name: Column) -> Column:
    return F.get(F.map_values(F.map_filter(surnames, lambda k, _: k == name)), F.lit(0))


def _renamed(part: Column, mentions: Column, surnames: Column) -> Column:
    """``part`` with each surname on its own replaced."""
    between, names = F.split(part, mentions, -1), F.regexp_extract_all(part, mentions, F.lit(0))
    return F.array_join(F.zip_with(between, names, lambda a, name: F.concat(a, F.coalesce(_new_surname(surnames, name), F.lit("")))), "")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct (kind, core). Where two entities would share
    one, or one would get what another is really called, the later one draws
    again, until all are distinct."""
    entities = entities.select("kind", "core", F.lit(0).alias("attempt"))
    while True:
        named = written(entities.withColumn("surrogate", _surrogate(key)), "surrogates")
        order = Window.partitionBy("kind", "surrogate").orderBy("attempt", "core")
        real = named.select("kind", F.col("core").alias("surrogate"), F.lit(True).alias("real"))
        checked = named.withColumn("place", F.row_number().over(order)).join(real, ["kind", "surrogate"], "left")
        clashes = (F.col("place") > 1) | F.col("real").isNotNull()
        if checked.where(clashes).isEmpty():
            return named.select("kind", "core", "surrogate")
        entities = written(checked.select("kind", "core", (F.col("attempt") + clashes.cast("int")).alias("attempt")), "entities")


def replace_private_data(docs: DataFrame, key: str, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with every email, phone number, card, account, address and so on
    in ``text`` replaced, and one more column, whose name is returned too: how
    many entities were replaced. NULL and clean texts stay as they are, and so do
    all other columns. Change ``key`` to make surrogates unlinkable to earlier ones.

    Entities travel by a digest of their text, so copies of a text are looked up
    once and rows need no ids. People are found by a known given name or by a title.
    Where a text names a person by surname alone, it gets the surname of that
    person's surrogate; this is counted only after a title.
    """
    digest, found, surnames, mentions, count = (free_name(docs, n) for n in ("text_digest", "text_surrogates", "text_surnames", "text_mentions", "n_replaced"))
    spotted = docs.select(F.md5(text).alias("text_digest"), F.posexplode(F.regexp_extract_all(text, F.lit(ANY), 0)).alias("place", "entity")).dropDuplicates(["text_digest", "place"])
    spotted = written(spotted.withColumn("kind", _kind(F.col("entity"))).withColumn("core", _core(F.col("kind"), F.col("entity"))), "entities")
    surrogates = assign_surrogates(spotted.select("kind", "core").distinct(), key)
    person = F.when((F.col("kind") == "person") & (F.length(_surname(F.col("entity"))) > 1), F.struct(_surname(F.col("entity")).alias("name"), _is_surname(F.col("entity")).alias("alone"), "place", _surname(F.col("surrogate")).alias("new")))
    placed = spotted.join(surrogates, ["kind", "core"]).select("text_digest", F.struct("place", _written_like(F.col("entity"), F.col("kind"), F.col("surrogate")).alias("surrogate"), F.when((F.col("kind") == "person") & _is_surname(F.col("entity")), F.col("entity")).alias("alone")).alias("placed"), person.alias("person"))
    by_text = placed.groupBy("text_digest").agg(F.sort_array(F.collect_list("placed")).alias("placed"), F.sort_array(F.collect_list("person")).alias("people")).withColumnRenamed("text_digest", digest)
    # Of several people with one surname the first named in full gives the new one.
    first = F.filter("people", lambda p, i: (i == 0) | (F.get(F.col("people"), i - 1)["name"] != p["name"]))
    by_text = by_text.withColumn(surnames, F.map_from_entries(F.transform(first, lambda p: F.struct(p["name"], p["new"])))).drop("people")
    by_text = by_text.withColumn(found, F.transform("placed", lambda p: F.coalesce(_new_surname(F.col(surnames), p["alone"]), p["surrogate"]))).drop("placed")
    joined = docs.withColumn(digest, F.md5(text)).join(by_text, digest, "left")
    joined = joined.withColumn(mentions, F.when(F.size(surnames) > 0, _mentions(F.col(text), F.col(surnames))))
    parts = F.split(F.col(text), ANY, -1)
    replaced = F.array_join(F.zip_with(parts, F.col(found), lambda part, own: F.concat(F.when(F.col(mentions).isNull(), part).otherwise(_renamed(part, F.col(mentions), F.col(surnames))), F.coalesce(own, F.lit("")))), "")
    changed = {text: F.when(F.col(found).isNull(), F.col(text)).otherwise(replaced).alias(text)}
    return joined.select(*(changed.get(c, F.col(f"`{c}`")) for c in docs.columns), F.coalesce(F.size(found), F.lit(0)).alias(count)), count


def private_data_replaced(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_chars`` brought in line."""
    replaced, count = replace_private_data(docs, key)
    length = F.when(F.col(count) > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return replaced.withColumn("n_chars", length).select([f"`{c}`" for c in docs.columns])
