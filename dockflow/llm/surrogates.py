"""Personal data replaced by surrogates of the same kind and form.

E-mail, card, phone, tax and network numbers are found by pattern, card numbers also
by their check digit, and persons by the form of address or degree before their name.
Where a person's surname or single given name stands alone in the same document, it
is replaced too. Each distinct entity gets one surrogate, made
from a keyed hash: digits become digits between the same separators, an address
keeps its top-level domain and its case, a man's name in Cyrillic letters becomes
another man's name in Cyrillic letters. All given names and initials of a person
become one given name, and people who share a surname still do. The same entity has the same surrogate in
every document, also where it is written with other separators or another case.

A hash can give two entities the same surrogate, or one that is another entity's
real value. Such surrogates are drawn again until none is left, so distinct
entities stay distinct and nobody's data stand in for somebody else's.

Texts of documents without personal data aren't touched, nor sent between tasks.
Null texts stay null. Rows that share an id, or have none, are replaced alike.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import read_table, text_of
from dockflow.operators.materialize import materialize

#: Forms of address, by the gender of the names that follow them.
TITLES = {
    "male": ("Mr", "Mister", "Herr", "Monsieur", "Señor", "Don", "Господин", "господин"),
    "female": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mademoiselle", "Señora", "Señorita", "Doña", "Госпожа", "госпожа"),
    "any": ("Dr", "Prof", "Professor", "Doctor", "Доктор", "доктор", "Профессор", "профессор"),
}
#: Syllables that names are put together from; a woman's given name ends in an a besides.
SYLLABLES = {
    "latin": ("bar", "den", "fal", "gor", "hal", "kin", "lan", "mer", "nor", "ris", "sal", "ten", "tor", "ver", "wen", "zel"),
    "cyrillic": ("бар", "вер", "гор", "дан", "зел", "кир", "лан", "мар", "нор", "рис", "сал", "тар", "тер", "фал", "хол", "шан"),
}

#: Country codes at the start of phone numbers that are long enough to have one.
COUNTRY_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?=\d{6})"

_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
_GAP = r"[ \xA0]"
#: What may stand between a form of address and the name.
_DEGREES = (r"(?:(?:Dr|Prof|Mag|Lic|Dipl|Ing|med|dent|vet|phil|jur|iur|rer|nat|pol|oec|theol|habil|mult|h|c)\.[ \xA0-]?"
            r"|(?:Dr|Prof|Professor|Professorin|Doctor|Doktor|[Дд]октор|[Пп]рофессор)[ \xA0])*+")
#: Small words within a name.
_PARTICLES = (r"(?:(?:von|vom|van|der|den|de|del|della|di|da|do|dos|das|du|la|las|los|le|zu|zur|zum|af|av|bin|bint|ibn"
              r"|ben|abu|al|el|ter|ten)[ \xA0]|(?:al|el)-|[dl]['’])*+")
#: An apostrophe belongs to the name in O'Neil, but not in Smith's.
_JOINT = r"(?:-(?=\p{L})|['’](?=\p{Lu}|\p{Ll}{3}))"
#: "Don" is missing here, as it is a given name too.
_NO_NAME = "|".join(["Jr", "Sr", "II", "III", "IV", *(t for t in _TITLE.split("|") if t != "Don")])
_NAME = (rf"(?!(?:{_NO_NAME})(?!\p{{L}}))\p{{Lu}}(?:[\p{{L}}\p{{M}}]++|(?={_JOINT}))"
         rf"(?:{_JOINT}[\p{{L}}\p{{M}}]++)*+")
_WORD = rf"{_PARTICLES}(?:{_NAME}|\p{{Lu}}\.|\p{{Lu}}(?={_GAP}{_NAME}))"
_ADDRESSED = rf"(?:{_TITLE})\.?{_GAP}{_DEGREES}"
#: Kinds in the order in which they are tried, each with its pattern.
ENTITIES = {
    "email": r"(?<![\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]++@(?:[\p{L}\p{M}\p{N}-]+\.)+\p{L}{2,}",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "phone": r"(?<![\w+])(?:\+|00)\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,4}(?!\d)"
             r"|(?<![\w(])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])"
             r"|(?<![\w.-])(?<!\d )[2-9]\d{2} [2-9]\d{2} \d{4}(?![\w-]| \d)",
    "card": r"(?<![\w.-])(?:[2-6]\d{3}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})(?!\w)",
    "tax": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "person": rf"(?<!\p{{L}}){_ADDRESSED}{_WORD}(?:(?:{_GAP}|(?<=\.)-?){_WORD})*+",
}
ANY_ENTITY = "|".join(ENTITIES.values())


def _has_entity(text: Column) -> Column:
    """Whether the text holds an entity; most texts are told by a quick look for digits, @ and titles."""
    may = F.rlike(text, F.lit("[0-9@]"))
    for title in sorted({t for titles in TITLES.values() for t in titles}):
        may = may | F.contains(text, F.lit(title))
    return may & F.rlike(text, F.lit(ANY_ENTITY))


def _is_real(mention: Column) -> Column:
    """False for numbers that look like a card's but have a wrong check digit."""
    return (~F.rlike(mention, F.lit(f"^(?:{ENTITIES['card']})$"))
            | F.call_function("luhn_check", F.regexp_replace(mention, "[^0-9]", "")))


def _kind(mention: Column) -> Column:
    kinds = [F.when(F.rlike(mention, F.lit(f"^(?:{pattern})$")), kind) for kind, pattern in ENTITIES.items()]
    return F.coalesce(*kinds)


def _name_parts(mention: Column) -> tuple[Column, Column, Column, Column]:
    """Form of address with degrees, given names, particles and surname of a person; together the mention."""
    head = F.regexp_extract(mention, f"^({_ADDRESSED})", 1)
    surname = F.regexp_extract(mention, rf"((?:{_NAME}|\p{{Lu}}\.)$)", 1)
    between = F.substr(mention, F.length(head) + 1, F.length(mention) - F.length(head) - F.length(surname))
    split = rf"^(.*?)(?<![\p{{L}}\p{{M}}])({_PARTICLES})$"
    return head, F.regexp_extract(between, split, 1), F.regexp_extract(between, split, 2), surname


def _same(name: Column) -> Column:
    """A name without what its spellings differ in: case, marks and spaces."""
    return F.trim(F.regexp_replace(F.upper(name), r"[^\p{L}\p{M}]+", " "))


def _in_case_of(name: Column, surrogate: Column) -> Column:
    return F.when(F.rlike(name, F.lit(r"^(?=.*\p{Lu}{2})\P{Ll}*$")), F.upper(surrogate)).otherwise(surrogate)


def _given_core(kind: Column, mention: Column) -> Column:
    """What tells people of one surname apart; null where no given name is written."""
    _, given, _, surname = _name_parts(mention)
    return F.when((kind == "person") & (given != ""), F.concat_ws("|", _same(surname), _same(given)))


def _core(kind: Column, mention: Column) -> Column:
    """What makes two mentions the same entity: a surname, or digits and letters without separators."""
    return (F.when(kind == "person", _same(_name_parts(mention)[3]))
            .when(kind == "address", mention)
            .when(kind == "email", F.upper(mention))
            .when(kind == "phone", F.concat(F.when(F.rlike(mention, F.lit(r"^(?:\+|00)")), "").otherwise("1"),
                                            F.regexp_replace(_marked(mention), "[^0-9]", "")))
            .otherwise(F.regexp_replace(mention, r"[^0-9A-Z]", "")))


def _script(name: Column) -> Column:
    return F.when(F.rlike(name, F.lit(r"\p{IsCyrillic}")), "cyrillic").otherwise("latin")


def _pick(words: tuple[str, ...], number: Column) -> Column:
    return F.get(F.array(*map(F.lit, words)), F.pmod(number, F.lit(len(words))).cast("int"))


def _surrogate(kind: Column, core: Column, key: str, attempt: int) -> Column:
    """The surrogate core: for numbers as many digits, for names a name, for e-mail a mailbox.

    Names get longer with each attempt, so there are always enough of them.
    """
    secret = F.concat_ws("|", F.lit(key), F.lit(attempt), kind, core)
    digest = F.sha2(secret, 512)
    digits = F.translate(digest, "abcdef", "012345")
    octets = [F.conv(F.substring(digest, 1 + 4 * i, 4), 16, 10).cast("long") % 254 + 1 for i in range(4)]
    letters = [F.conv(F.substring(digest, 1 + 4 * i, 4), 16, 10).cast("long") for i in range(min(5 + attempt, 32))]

    def name(script: str, spared: int) -> Column:
        return F.concat(*(_pick(SYLLABLES[script], n) for n in letters[spared:]))

    latin = name("latin", 0)
    surname = F.when(_script(core) == "latin", latin).otherwise(name("cyrillic", 0))
    given = F.when(_script(core) == "latin", name("latin", 3)).otherwise(name("cyrillic", 3))
    return (F.when(kind == "person", F.initcap(surname)).when(kind == "given", F.initcap(given))
            .when(kind == "phone", F.concat(F.regexp_extract(core, COUNTRY_CODE, 0), digits))
            .when(kind == "address", F.concat_ws(".", *octets))
            .when(kind == "email", F.concat(latin, F.lit("."), F.substring(digits, 30, 4)))
            .otherwise(digits))


def _filled(number: Column, surrogate: Column) -> Column:
    """Each digit in turn replaced by the next one of the surrogate."""
    return F.aggregate(
        F.split(number, ""),
        F.struct(F.lit(0).alias("at"), F.substring(number, 1, 0).alias("out")),
        lambda done, c: F.struct(
            (done["at"] + F.rlike(c, F.lit(r"\d")).cast("int")).alias("at"),
            F.concat(done["out"], F.when(F.rlike(c, F.lit(r"\d")),
                                         F.substr(surrogate, done["at"] + 1, F.lit(1))).otherwise(c)).alias("out")))["out"]


def _marked(phone: Column) -> Column:
    """A phone number with O for the zeros that only some spellings have: 00 for +, and (0)."""
    return F.regexp_replace(phone, r"^0(?=0)|(?<=^[0O])0|(?<=\()0(?=\))", "O")


def _phone(mention: Column, surrogate: Column) -> Column:
    """The surrogate starts with the country code, which some spellings leave out."""
    own = F.when(F.rlike(mention, F.lit(r"^(?:\+|00)")), surrogate).otherwise(F.substring(surrogate, 2, 128))
    return F.translate(_filled(_marked(mention), own), "O", "0")


def _looks(kind: Column, core: Column, surrogate: Column) -> Column:
    """The core that a surrogate has once it is written, the same for all spellings of its entity."""
    mailbox = F.concat(surrogate, F.lit("@mail.example."), F.regexp_extract(core, r"(\p{L}+)$", 1))
    return (F.when(kind == "person", F.upper(surrogate))
            .when(kind == "given", F.concat_ws("|", F.substring_index(core, "|", 1), F.upper(surrogate)))
            .when(kind == "email", F.upper(mailbox)).when(kind == "address", surrogate)
            .otherwise(_filled(core, surrogate)))


def _given_name(mention: Column, given_surrogate: Column) -> Column:
    """The given name that stands for all those of the mention."""
    head, given, *_ = _name_parts(mention)
    title = F.regexp_extract(head, rf"^({_TITLE})\.?{_GAP}", 1)
    ending = F.when(~title.isin(*TITLES["female"]), "").when(_script(given_surrogate) == "latin", "a").otherwise("а")
    return _in_case_of(given, F.concat(given_surrogate, ending))


def _words(mention: Column, surrogate: Column, given_surrogate: Column) -> Column:
    """Names of a person that may stand alone, each as a pattern with what replaces it."""
    _, given, _, surname = _name_parts(mention)

    def alone(word: Column, new: Column) -> Column:
        pattern = F.concat(F.lit(r"(?<![\p{L}\p{M}\p{N}@._-])"), word, F.lit(r"(?![\p{L}\p{M}\p{N}@_-])"))
        return F.when(F.rlike(word, F.lit(r"^\p{Lu}[\p{L}\p{M}'’-]{2,}$")), F.struct(pattern.alias("pattern"), new.alias("new")))

    return F.array_compact(F.array(alone(surname, _in_case_of(surname, surrogate)),
                                   alone(F.trim(given), _given_name(mention, given_surrogate))))


def _written(kind: Column, mention: Column, surrogate: Column, given_surrogate: Column) -> Column:
    """The surrogate in the form of the mention."""
    mailbox = F.concat(surrogate, F.lit("@mail.example."), F.regexp_extract(mention, r"(\p{L}+)$", 1))
    mailbox = F.when(F.rlike(mention, F.lit("[a-z]")), mailbox).otherwise(F.upper(mailbox))
    head, given, particles, surname = _name_parts(mention)
    person = F.concat(head, F.when(given != "", F.concat(_given_name(mention, given_surrogate), F.lit(" "))).otherwise(""),
                      particles, _in_case_of(surname, surrogate))
    return (F.when(kind == "person", person).when(kind == "email", mailbox)
            .when(kind == "address", surrogate)
            .when(kind == "phone", _phone(mention, surrogate))
            .otherwise(_filled(mention, surrogate)))


def entity_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """``mention``, ``surrogate`` and a person's ``words`` for distinct mentions, distinct for distinct entities."""
    kind = _kind(F.col("mention"))
    mentions = materialize(mentions.select("mention", kind.alias("kind")).select(
        "mention", "kind", _core(F.col("kind"), F.col("mention")).alias("core"),
        _given_core(F.col("kind"), F.col("mention")).alias("given")), "entity_mentions")
    given = mentions.filter("given IS NOT NULL").select(F.lit("given").alias("kind"), F.col("given").alias("core"))
    entities = materialize(mentions.select("kind", "core").unionByName(given).distinct(), "entities")
    waiting = entities
    settled: DataFrame | None = None
    attempt = 0
    while True:
        drawn = materialize(waiting.withColumn(
            "name", _surrogate(F.col("kind"), F.col("core"), key, attempt)).withColumn(
            "looks", _looks(F.col("kind"), F.col("core"), F.col("name"))), "surrogates_drawn")
        first = drawn.groupBy("kind", "looks").agg(F.min("core").alias("core"))
        free = first.join(entities.select("kind", F.col("core").alias("looks")), ["kind", "looks"], "left_anti")
        if settled is not None:
            free = free.join(settled.select("kind", "looks"), ["kind", "looks"], "left_anti")
        good = drawn.join(free.select("kind", "core"), ["kind", "core"], "left_semi")
        settled = materialize(good if settled is None else settled.unionByName(good), "surrogates")
        waiting = materialize(drawn.join(settled, ["kind", "core"], "left_anti").select("kind", "core"),
                              "surrogates_waiting")
        if waiting.isEmpty():
            break
        attempt += 1
    given = settled.filter("kind = 'given'").select(F.col("core").alias("given"), F.col("name").alias("given_name"))
    return (mentions.join(settled.select("kind", "core", "name"), ["kind", "core"]).join(given, "given", "left")
            .select("mention", _written(F.col("kind"), F.col("mention"), F.col("name"), F.col("given_name"))
                    .alias("surrogate"),
                    F.when(F.col("kind") == "person", _words(F.col("mention"), F.col("name"), F.col("given_name")))
                    .otherwise(F.array()).alias("words")))


def replace_personal_data(docs: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, text with surrogates and n_replaced of every row; ``key`` keeps surrogates secret."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    has = _has_entity(text_of("text"))
    found = F.regexp_extract_all("text", F.lit(ANY_ENTITY), F.lit(0))
    held = materialize(rows.filter(has).select("doc_id", F.explode(found).alias("mention"))
                       .filter(_is_real(F.col("mention"))).distinct(), "personal_data")
    names = materialize(entity_surrogates(held.select("mention").distinct(), key), "entity_surrogates")
    known = (held.join(names, "mention").groupBy(F.col("doc_id").alias("of"))
             .agg(F.map_from_entries(F.collect_list(F.struct("mention", "surrogate"))).alias("names"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_list("words")))).alias("words")))
    known = materialize(known, "document_surrogates")
    parts = F.arrays_zip(F.split("text", ANY_ENTITY, -1).alias("gap"), found.alias("mention"))

    def between(gap: Column) -> Column:
        return F.aggregate(F.coalesce("words", F.array().cast("array<struct<pattern:string,new:string>>")), gap,
                           lambda text, w: F.regexp_replace(text, w["pattern"], w["new"]))

    def places(part: Column) -> Column:
        alone = F.aggregate(F.coalesce("words", F.array().cast("array<struct<pattern:string,new:string>>")), F.lit(0),
                            lambda n, w: n + F.regexp_count(part["gap"], w["pattern"]))
        return alone + F.coalesce(F.map_contains_key("names", F.coalesce(part["mention"], F.lit(""))), F.lit(False)).cast("int")

    filled = F.transform("parts", lambda p: F.concat(between(p["gap"]), F.coalesce(
        F.element_at("names", p["mention"]), p["mention"], F.lit(""))))
    replaced = (rows.filter(has).join(known, F.col("doc_id").eqNullSafe(F.col("of")), "left")
                .select("doc_id", "names", "words", parts.alias("parts"))
                .select("doc_id", F.array_join(filled, "").alias("text"),
                        F.aggregate("parts", F.lit(0), lambda n, p: n + places(p)).cast("long").alias("n_replaced")))
    return replaced.unionByName(rows.filter(~has).withColumn("n_replaced", F.lit(0).cast("long")))


def personal_data_report(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with personal data replaced, and how many places were.

    Without a ``key`` the run draws one and forgets it, so nobody can compute the
    surrogates again. Give a secret one to have the same surrogates in several runs.
    """
    return replace_personal_data(read_table(spark, data_dir, "documents"), key or secrets.token_hex(32))
