"""Replace personal data and secrets by keyed surrogates, in DataFrame functions only.

A surrogate has the format of what it replaces: letters stay letters of the same case
and script, digits stay digits, separators stay.  Card numbers keep a valid check digit,
addresses of hosts stay addresses, and names keep their title's gender.  The same entity
gets the same surrogate everywhere, in whichever format it is written; different entities
get different ones, and none that the corpus itself holds.  Without the key the
replacement can't be traced back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.session import materialize

FEMALE = r"Mrs|Ms|Miss|Frau|Señora|Sra|Doña|Madame|Mme|Mlle|госпожа|κυρία|Κυρία"
MALE = r"Mr|Herr|Señor|Sr|Don|Monsieur|господин|κύριος|Κύριος"
TITLE = rf"{FEMALE}|{MALE}|Dr|Prof|Professor"
_NAME_WORD = r"\p{Lu}[\p{L}\p{M}]*(?:['’-]?\p{L}[\p{L}\p{M}]*)+"
NAME = rf"(?<!\p{{L}})(?:{TITLE})\.? {_NAME_WORD}(?: {_NAME_WORD}){{0,2}}"
EMAIL = r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{N}_.%+-]++@[\p{L}\p{N}_-]+(?:\.[\p{L}\p{N}_-]+)*\.\p{L}{2,}"
CREDENTIAL = r"(?i:password|passwd|token|secret|api_?key) ?[=:] ?[\"']?[^\s\"',;]{4,}"
ACCESS_KEY = r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)"
HOST = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
PHONE = (
    r"(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)"
    r"|(?<!\w)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\w.-])\d{3}([.-])\d{3}\1\d{4}(?![\w-])"
)
NATIONAL_ID = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
ACCOUNT = r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
ENTITY = "|".join((NAME, EMAIL, CREDENTIAL, ACCESS_KEY, HOST, PHONE, NATIONAL_ID, ACCOUNT, CARD))
#: Letters to draw from for each script: capitals, if it has them, and the others.
SCRIPTS = {
    "IsLatin": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
    "IsCyrillic": ("АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", "абвгдежзиклмнопрстуфхцчшэюя"),
    "IsGreek": ("ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ", "αβγδεζηθικλμνξοπρστυφχψω"),
    "IsArabic": ("", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي"),
    "IsHebrew": ("", "אבגדהוזחטיכלמנסעפצקרשת"),
    "IsHan": ("", "安白成大方高国海和建江金立林明平青山石文新永元中"),
}
#: A text without a match of this holds no entity; it is much faster to test.
HINT = rf"[0-9@]|[=:]|{TITLE}"


def entities(text: Column) -> Column:
    """All entities of a text, in order."""
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).otherwise(
        F.array().cast("array<string>")
    )


def _is(entity: Column, pattern: str) -> Column:
    return entity.rlike(f"^(?:{pattern})$")


def kind(entity: Column) -> Column:
    """What an entity is."""
    tests = {"email": EMAIL, "name": NAME, "credential": CREDENTIAL, "access_key": ACCESS_KEY, "host": HOST}
    tests |= {"phone": PHONE, "national_id": NATIONAL_ID, "card": CARD}
    return F.coalesce(*(F.when(_is(entity, pattern), F.lit(name)) for name, pattern in tests.items()), F.lit("account"))


def _fixed(entity: Column) -> Column:
    """The part in front that stays: a name's title, a credential's label, a key's prefix, a leading digit."""
    kept = rf"^(?:(?:{TITLE})\.? |(?i:password|passwd|token|secret|api_?key) ?[=:] ?[\"']?|AKIA|\+?\d(?=[\d ().-]{{9,}}$))"
    return F.when(_is(entity, HOST) | _is(entity, EMAIL), F.lit("")).otherwise(F.regexp_extract(entity, kept, 0))


def identity(entity: Column) -> Column:
    """The same text for all ways of writing one entity: no separators, and lower case where case is free."""
    body = F.substring(entity, F.length(_fixed(entity)) + 1, F.length(entity))
    plain = F.regexp_replace(entity, r"[^\p{L}\p{N}]", "")
    return (
        F.when(_is(entity, EMAIL), F.lower(entity))
        .when(_is(entity, NAME), F.lower(F.regexp_replace(entity, r"^\S+ ", "")))
        .when(_is(entity, CREDENTIAL) | _is(entity, HOST), body)
        .otherwise(plain)
    )


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _drawn(alphabet: str, draw: Column) -> Column:
    return F.substring(F.lit(alphabet), F.pmod(draw, F.lit(len(alphabet))).cast("int") + 1, F.lit(1))


def _longer(size: int, attempt: Column, every: int) -> Column:
    """``size``, and one more for each so many attempts: where all short surrogates are taken, longer ones are free."""
    return (F.lit(size) + F.floor(attempt / every)).cast("int")


def _same_class(body: Column, seed: Column) -> Column:
    """Replace every letter and digit by one of its class; separators stay and don't count."""

    def replaced(letter: Column, i: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(body, F.lit(1), i + 1), r"[^\p{L}\p{N}]", ""))
        return _bound(F.xxhash64(seed, place), lambda draw: of_class(letter, draw))

    def of_class(letter: Column, draw: Column) -> Column:
        return (
            F.when(letter.rlike("[0-9]"), _drawn("0123456789", draw))
            .when(letter.rlike(r"[^\p{L}]"), letter)
            .otherwise(F.coalesce(*of_script(letter, draw), _drawn(SCRIPTS["IsLatin"][1], draw)))
        )

    def of_script(letter: Column, draw: Column) -> list[Column]:
        return [
            F.when(letter.rlike(rf"[{case}&&\p{{{script}}}]"), _drawn(alphabet, draw))
            for script, alphabets in SCRIPTS.items()
            for case, alphabet in zip((r"\p{Lu}", r"\P{Lu}"), alphabets, strict=True)
            if alphabet
        ]

    return F.array_join(F.transform(F.split(body, ""), replaced), "")


def _person(entity: Column, key: str, attempt: Column) -> Column:
    """New names of open syllables; they end as the title's gender has it, without one as the given name suggests."""
    either = ~entity.rlike(rf"^(?:{MALE})(?!\p{{L}})") & entity.rlike(r"^\S+ \p{L}+[aаαά] ")
    female = entity.rlike(rf"^(?:{FEMALE})(?!\p{{L}})") | either
    cyrillic, greek = entity.rlike(r"\p{IsCyrillic}"), entity.rlike(r"\p{IsGreek}")
    names = F.split(F.regexp_replace(entity, r"^\S+ ", ""), " ")

    def renamed(name: Column, i: Column) -> Column:
        seed = F.xxhash64(F.lit(key), F.lower(name), attempt)

        def syllables(consonants: str, vowels: str) -> Column:
            def one(k: Column) -> Column:
                return F.concat(_drawn(consonants, F.xxhash64(seed, k)), _drawn(vowels, F.xxhash64(seed, -k)))

            return F.array_join(F.transform(F.sequence(F.lit(1), _longer(4, attempt, 4)), one), "")

        given = (i == 0) & (F.size(names) > 1)
        latin = F.concat(
            syllables("bdfgklmnprstvz", "aeiou"), F.when(~given, F.lit("n")).when(female, F.lit("na")).otherwise(F.lit("no"))
        )
        russian = F.concat(
            syllables("бвгдзклмнпрст", "аеиоу"),
            F.when(given, F.when(female, F.lit("на")).otherwise(F.lit("н"))).otherwise(
                F.when(female, F.lit("ва")).otherwise(F.lit("в"))
            ),
        )
        hellenic = F.concat(syllables("βγδκλμνπρστφ", "αεηιου"), F.when(female, F.lit("να")).otherwise(F.lit("νης")))
        return F.initcap(F.when(cyrillic, russian).when(greek, hellenic).otherwise(latin))

    return F.array_join(F.transform(names, renamed), " ")


def _check_digit(number: Column) -> Column:
    """The digit that makes a card number valid when it follows ``number``."""
    digits = F.filter(F.reverse(F.split(F.regexp_replace(number, r"\D", ""), "")), lambda x: x != "")
    doubled = F.transform(digits, lambda x, i: x.cast("int") * F.when(i % 2 == 0, F.lit(2)).otherwise(F.lit(1)))
    total = F.aggregate(doubled, F.lit(0), lambda n, x: n + F.when(x > 9, x - 9).otherwise(x))
    return ((10 - total % 10) % 10).cast("string")


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The replacement of an entity; another ``attempt`` gives another one."""

    def of_number(attempt: Column) -> Column:
        fixed = _fixed(entity)
        known = F.struct(
            fixed.alias("fixed"),
            F.substring(entity, F.length(fixed) + 1, F.length(entity)).alias("body"),
            F.xxhash64(F.lit(key), identity(entity), attempt).alias("seed"),
            kind(entity).alias("kind"),
        )
        return _bound(known, lambda k: _replacement(entity, key, attempt, k["fixed"], k["body"], k["seed"], k["kind"]))

    return _bound(attempt, of_number)


def _replacement(
    entity: Column, key: str, attempt: Column, fixed: Column, body: Column, seed: Column, kind_: Column
) -> Column:
    secret = kind_ == "credential"
    # A secret of signs only has nothing to draw anew, so letters take their place.
    drawn = F.when(secret & ~body.rlike(r"[\p{L}\p{N}]"), F.repeat(F.lit("x"), F.length(body))).otherwise(body)
    more = F.when(secret, attempt).otherwise(_longer(0, attempt, 8))
    number = F.concat(fixed, _same_class(F.concat(drawn, F.repeat(F.lit("0"), more.cast("int"))), seed))
    octets = F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (F.pmod(F.xxhash64(seed, i), F.lit(254)) + 1).cast("string"))
    user = F.concat(F.substring_index(entity, "@", 1), F.repeat(F.lit("0"), attempt.cast("int")))
    place = _same_class(F.lit("abcdef"), F.xxhash64(F.lit(key), F.lower(F.substring_index(entity, "@", -1))))
    card = F.substring(number, F.lit(1), F.length(number) - 1)
    return (
        F.when(kind_ == "email", F.concat(_same_class(user, seed), F.lit("@"), place, F.lit(".example")))
        .when(kind_ == "name", F.concat(fixed, _person(entity, key, attempt)))
        .when(kind_ == "host", F.array_join(octets, "."))
        .when(kind_ == "card", F.concat(card, _check_digit(card)))
        .otherwise(number)
    )


def _mentions(gap: Column, found: Column, made: Column) -> Column:
    """Text between entities, where the names found in the document are replaced without their title too."""

    def words(entity: Column) -> Column:
        return F.split(F.regexp_replace(entity, rf"^(?:{TITLE})\.? ", ""), " ")

    pairs = F.zip_with(found, made, lambda old, new: F.when(_is(old, NAME), F.arrays_zip(words(old), words(new))))
    pairs = F.flatten(F.array_compact(pairs))

    def without(text: Column, pair: Column) -> Column:
        word = F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), pair["0"], F.lit(r"\E(?![\p{L}\p{N}])"))
        return F.regexp_replace(text, word, pair["1"])

    return F.when(F.exists(found, lambda x: _is(x, NAME)), F.aggregate(pairs, gap, without)).otherwise(gap)


def collisions(found: DataFrame, key: str) -> DataFrame:
    """Entities whose first surrogate is taken: identity and the attempt that gives a free one.

    ``found`` has a column ``entity``.  A surrogate is taken if another entity has it or
    if the corpus itself holds it.
    """
    known = found.select("entity", identity(F.col("entity")).alias("identity"))
    known = materialize(known.groupBy("identity").agg(F.min("entity").alias("entity")), "entities")
    waiting, settled, attempt = known, None, 0
    while True:
        drawn = waiting.withColumn("new", surrogate(F.col("entity"), key, F.lit(attempt)))
        drawn = drawn.select("identity", identity(F.col("new")).alias("made"))
        first = drawn.groupBy("made").agg(F.min("identity").alias("identity"))
        free = first.join(known.select(F.col("identity").alias("made")), "made", "left_anti")
        if settled is not None:
            free = free.join(settled.select("made"), "made", "left_anti")
        free = free.withColumn("attempt", F.lit(attempt))
        settled = materialize(free if settled is None else settled.unionByName(free), "surrogates")
        waiting = materialize(known.join(settled.select("identity"), "identity", "left_anti"), "taken")
        if waiting.isEmpty():
            return settled.filter("attempt > 0").select("identity", "attempt")
        attempt += 1


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Replace all entities in ``text``; add ``entity_kinds``, what was replaced, in order.

    Null and empty texts stay as they are.  Rows that share a doc_id are treated alike.
    """
    columns = [c for c in docs.columns if c != "entity_kinds"]
    docs = docs.select(columns)
    found = docs.select(F.explode(entities(F.col("text"))).alias("entity"))
    taken = collisions(found, key)
    if taken.isEmpty():
        docs = docs.withColumn("_attempts", F.lit(None).cast("map<string,int>"))
    else:
        mentions = docs.select("doc_id", F.explode(entities(F.col("text"))).alias("entity"))
        mentions = mentions.select("doc_id", identity(F.col("entity")).alias("identity")).distinct().join(taken, "identity")
        attempts = F.map_from_entries(F.collect_set(F.struct("identity", "attempt"))).alias("_attempts")
        docs = docs.join(mentions.groupBy("doc_id").agg(attempts), "doc_id", "left")
    marked = docs.withColumn("_found", entities(F.col("text")))

    def replaced(entity: Column) -> Column:
        return surrogate(entity, key, F.coalesce(F.try_element_at("_attempts", identity(entity)), F.lit(0)))

    marked = marked.withColumn("_made", F.transform("_found", replaced))
    gaps = F.transform(F.split("text", ENTITY, -1), lambda gap: _mentions(gap, F.col("_found"), F.col("_made")))
    text = F.array_join(F.zip_with(gaps, F.col("_made"), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    out = marked.withColumn("entity_kinds", F.transform("_found", kind))
    return out.withColumn("text", F.when(F.size("_found") > 0, text).otherwise(F.col("text"))).drop("_found", "_made", "_attempts")


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data and secrets replaced.

    The key comes from the setting ``tablesync.surrogate.key``; without it a fixed one is used,
    which keeps runs comparable but lets anyone who knows it repeat the replacement.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return replace_entities(docs, spark.conf.get("tablesync.surrogate.key", "example key"))
