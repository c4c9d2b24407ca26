"""Personal data and secrets replaced by keyed surrogates of the same kind and form."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import discard, materialize

_MALE = ["Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Κύριος"]
_FEMALE = ["Mrs", "Ms", "Miss", "Madam", "Lady", "Frau", "Professorin", "Madame", "Mme", "Señora", "Sra", "Dra", "Profesora",
           "Госпожа", "Κυρία"]
_EITHER = ["Dr", "Doctor", "Doktor", "Docteur", "Prof", "Professor", "Professeur", "Profesor", "Mx", "Доктор", "Профессор", "Δρ"]
_TITLE = rf"(?:(?:{'|'.join(_MALE + _FEMALE + _EITHER)})\.? ){{1,3}}+"
_SECRET_NAME = r"(?i:password|passwd|secret|token|api_?key) ?[=:] ?\"?"
_PHONES = [
    r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)",                 # without a number that follows
    r"\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,4}(?!\d)",
    r"\+\d{1,3}(?: ?\(0\))?[ -]\d(?:[ -]\d{2,4}){3,5}(?!\d)",                 # +33 1 23 45 67 89
    r"\+\d{1,3}[ .]?\(?\d{1,4}\)?(?:\.\d{2,4}){2,5}(?!\d)",                    # +1.743.555.3824
    r"(?<!\p{N}[.-])(?:1[ .-])?(?:\(\d{3}\)[ -]?\d{3}[ .-]|\d{3}[.-]\d{3}[ .-]|\d{3} \d{3}[.-])\d{4}(?!\d)",    # (743) 555-3824
    r"(?<!\p{N}[.-])(?:\(0\d{1,4}\) ?|0\d{2,4}(?: ?[/-] ?| ))(?:\d{5,8}|\d{3,4}[ -]\d{3,4})(?!\d)",  # 0171 1234567
    r"(?<!\p{N}[.-])0\d(?:[ .-]\d\d){4}(?!\d)",                                             # 01 23 45 67 89
]
#: Groups with spaces only may count anything, so a word such as "call" has to introduce them.
_SPACED = r"(?:1 )?\d{3} \d{3} \d{4}(?!\d)"
_CALL = r"(?<=(?i:call|phone|telephone|tel|mobile|cell|fax|ring|dial|text)[^\p{L}\p{N}]{1,3})"
_HEX = "[0-9A-Fa-f]{1,4}"
#: A word of a name, without the "'s" of a possessive.
_NAME_WORD = r"\p{Lu}(?:[\p{L}-]|'(?!s(?!\p{L})))++"
_IPV4 = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: What is detected, in order of precedence.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "secret": rf"(?<![\p{{L}}\p{{N}}_]){_SECRET_NAME}[^\s\"]{{8,}}",
    "access_key": r"(?<![\p{L}\p{N}])AKIA[A-Z0-9]{16}(?![\p{L}\p{N}])",
    "name": rf"(?<![\p{{L}}\p{{N}}]){_TITLE}{_NAME_WORD}(?: {_NAME_WORD}){{0,2}}",
    "ipv6": rf"(?<![\p{{L}}\p{{N}}:.])(?:(?:{_HEX}:){{6}}(?:{_IPV4}|{_HEX}:{_HEX})|(?=[A-Fa-f:]*\d)[0-9A-Fa-f]{{2,4}}(?::{_HEX}){{0,6}}::"
            rf"(?:(?:{_HEX}:){{0,5}}(?:{_IPV4}|{_HEX}))?)(?![\p{{L}}\p{{N}}:])",
    "phone": rf"(?<![\p{{N}}+])(?:{'|'.join(_PHONES)}|{_CALL}{_SPACED})",
    "ip": rf"(?<![\d.]){_IPV4}(?!\.?\d)",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: What a text is searched for once it introduces somebody by title: any word may be a mention of that name.
_ANY_OR_MENTION = rf"{_ANY}|(?<![\p{{L}}\p{{N}}]){_NAME_WORD}"
_TITLES = _MALE + _FEMALE + _EITHER
#: Titles that hold no other title: a text without any of these names nobody by title.
_SHORT_TITLES = [t for t in _TITLES if not any(other != t and other in t for other in _TITLES)]
#: A secret that is masked already: one symbol all through, perhaps with the punctuation behind it.
_MASK = r"^([^\p{L}\p{N}])\1{5,}[^\p{L}\p{N}]{0,2}$"
_SYMBOLS = "!#$%&*+-=?@^_~"
# Syllables and, by gender, endings from which names are made.
_SYLLABLES = {
    "latin": "ba be da do ka la le li ma mo na ni ra ro sa so ta te va vi".split(),
    "cyrillic": "ба бе да до ка ла ле ли ма мо на ни ра ро са со та те ва ви".split(),
    "greek": "βα βε δα δο κα λα λε λι μα μο να νι ρα ρο σα σο τα τε βα βι".split(),
}
_ENDINGS = {
    "latin": {"male": ["n", "rd", "s", "k"], "female": ["na", "lia", "ra", "sa"], "family": ["ner", "mann", "sen", "dal"]},
    "cyrillic": {"male": ["н", "рд", "с", "к"], "female": ["на", "лия", "ра", "са"], "family": ["нко", "вич", "дзе", "рук"]},
    "greek": {"male": ["νος", "ρης", "σος", "κης"], "female": ["να", "λια", "ρα", "σα"], "family": ["δης", "κου", "λος", "του"]},
}


def _array(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def _byte(digest: Column, k: Column) -> Column:
    """The k-th pseudo-random number (0 to 65535) of a 64-digit hexadecimal digest."""
    at = F.pmod(k * 4, F.lit(64)) + 1
    return F.pmod(F.conv(F.substring(digest, at, F.lit(4)), 16, 10).cast("int") + F.floor(k / 16).cast("int") * 7919, F.lit(65536))


def _characters(core: Column, digest: Column, fixed: Column) -> Column:
    """Every digit by a digit and every letter by a letter of its case, but for the first ``fixed`` characters.

    Symbols stay, unless there is nothing else.
    """
    bare = ~core.rlike(r"[\p{L}\p{N}]")

    def swap(c: Column, k: Column) -> Column:
        n = _byte(digest, k)
        letter = F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), F.pmod(n, F.lit(26)) + 1, F.lit(1))
        return (F.when(k < fixed, c).when(c.rlike(r"^\p{N}$"), F.pmod(n, F.lit(10)).cast("string"))
                 .when(c.rlike(r"^\p{Lu}$"), F.upper(letter)).when(c.rlike(r"^\p{L}$"), letter)
                 .when(bare, F.substring(F.lit(_SYMBOLS), F.pmod(n, F.lit(len(_SYMBOLS))) + 1, F.lit(1))).otherwise(c))
    return F.array_join(F.transform(F.split(core, ""), swap), "")


def _name(kind: Column, digest: Column, attempt: Column) -> Column:
    """Kind is name:<script>:<male, female or family>. Later attempts get longer, so new names never run out."""
    def one_of(values: list[str]) -> Callable[[Column], Column]:
        return lambda k: F.element_at(_array(values), F.pmod(_byte(digest, k), F.lit(len(values))) + 1)

    out = F.lit(None).cast("string")
    for script, syllables in _SYLLABLES.items():
        places = F.sequence(F.lit(1), 2 + F.floor(attempt / 3).cast("int"))
        stem = F.array_join(F.transform(places, one_of(syllables)), "")
        for role, endings in _ENDINGS[script].items():
            ending = one_of(endings)(F.lit(0))
            out = F.when(kind == f"name:{script}:{role}", F.initcap(F.concat(stem, ending))).otherwise(out)
    return out


def surrogate(kind: Column, core: Column, attempt: Column, key: str) -> Column:
    """The replacement of an entity's core, a keyed function of kind, core and attempt.

    Later attempts get longer, so a form with few possible values never runs out of new ones.
    """
    inner = F.sha2(F.concat_ws("\n", F.lit(key), kind, core, attempt.cast("string")), 256)
    digest = F.sha2(F.concat(F.lit(key), inner), 256)
    country = (F.when(core.startswith("+"), 1 + F.length(F.regexp_extract(core, r"^\+(1|7|\d\d)", 1)))
                .when(core.startswith("0"), 1).otherwise(0))
    plain = _characters(core, digest, F.when(kind == "phone", country).when(kind == "access_key", 4).otherwise(0))
    more = F.translate(F.substring(F.reverse(digest), F.lit(1), F.floor(attempt / 3).cast("int")), "abcdef", "012345")
    body = F.concat(F.substring(plain, F.lit(1), F.length(plain) - 1), more)
    card = F.get(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))),
                          lambda number: F.call_function("luhn_check", number)), F.lit(0))
    address = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)),
                                       lambda k: (F.pmod(_byte(digest, k), F.lit(254)) + 1).cast("string")), ".")
    # Addresses in 2001:db8 are reserved for examples.
    groups = F.regexp_replace(F.substring(digest, F.lit(1), F.lit(24)), "(.{4})", ":$1")
    long_address = F.concat(F.lit("2001:db8"), F.regexp_replace(groups, ":0+(?=[^:])", ":"))
    # The top-level domain "example" is reserved, so no real mailbox is ever named.
    email = F.concat(F.regexp_replace(plain, r"\.[^.@]+$", ""), more, F.lit(".example"))
    hexadecimal = F.substring(F.repeat(digest, 1 + F.floor(F.length(core) / 64).cast("int")), F.lit(1), F.length(core))
    return (F.when(kind == "card", card).when((kind == "ipv6") | (kind == "ip") & (attempt > 15), long_address)
             .when(kind == "ip", address).when(kind == "email", email)
             .when(kind.startswith("name:"), _name(kind, digest, attempt))
             .when((kind == "secret") & core.rlike("^[0-9a-f]+$"), F.concat(hexadecimal, more)).otherwise(F.concat(plain, more)))


def _may_hold_entities(text: Column) -> Column:
    """A quick test that no text with an entity fails, and most others do."""
    titled = reduce(Column.__or__, [text.contains(title) for title in _SHORT_TITLES]) & text.rlike(_TITLE)
    return F.coalesce(text.rlike("[0-9@=:]") | text.contains("AKIA") | titled, F.lit(False))


def _parts(raw: Column) -> Column:
    """An entity as (kind, piece): titles, names of secrets, masks and numbers that fail their check digit have kind ``keep``.

    A single capitalised word has kind ``mention``, as it may repeat a name.
    """
    def part(kind: str | Column, piece: Column) -> Column:
        return F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), piece.alias("piece"))

    title = F.regexp_extract(raw, rf"^{_TITLE}", 0)
    names = F.split(F.regexp_replace(raw, rf"^{_TITLE}", ""), " ")
    script = (F.when(raw.rlike(r" \p{IsCyrillic}"), "cyrillic").when(raw.rlike(r" \p{IsGreek}"), "greek").otherwise("latin"))
    # Titles for either gender leave it to the end of the first name.
    gender = (F.when(title.rlike(rf"(?:^| )(?:{'|'.join(_MALE)})\.? "), "male")
               .when(title.rlike(rf"(?:^| )(?:{'|'.join(_FEMALE)})\.? ") | F.get(names, F.lit(0)).rlike("(?i)[aаяαη]$"), "female").otherwise("male"))
    named = F.flatten(F.transform(names, lambda w, k: F.array(
        part("keep", F.when(k == 0, title).otherwise(" ")),
        part(F.concat_ws(":", F.lit("name"), script, F.when(k == F.size(names) - 1, "family").otherwise(gender)), w))))
    label = F.regexp_extract(raw, rf"^{_SECRET_NAME}", 0)
    value = F.substring(raw, F.length(label) + 1, F.length(raw))
    secret = F.array(part("keep", label), part(F.when(value.rlike(_MASK), "keep").otherwise("secret"), value))
    card = F.when(F.call_function("luhn_check", F.regexp_replace(raw, r"\D", "")), "card").otherwise("keep")
    out = F.when(raw.rlike(f"^{_NAME_WORD}$"), F.array(part("mention", raw))).otherwise(F.array(part(card, raw)))
    whole = {kind: F.array(part(kind, raw)) for kind in ("email", "access_key", "ipv6", "phone", "ip")}
    for kind in reversed([k for k in PATTERNS if k != "card"]):
        parts = {"name": named, "secret": secret, **whole}[kind]
        shape = f"{PATTERNS[kind]}|{_SPACED}" if kind == "phone" else PATTERNS[kind]
        out = F.when(raw.rlike(f"^(?:{shape})$"), parts).otherwise(out)
    return out


def _core(kind: Column, piece: Column) -> Column:
    """What mentions of one entity have in common, whatever their format."""
    halves = F.split(F.lower(piece), "::")
    head, tail = (F.filter(F.split(F.coalesce(F.get(halves, F.lit(k)), F.lit("")), ":"), lambda g: g != "") for k in (0, 1))
    groups = F.concat(head, F.array_repeat(F.lit("0"), 8 - F.size(head) - F.size(tail)), tail)
    address = F.array_join(F.transform(groups, lambda g: F.regexp_replace(g, "^0+(?=.)", "")), ":")
    return (F.when(kind == "ipv6", address).when(kind.isin("phone", "card"), F.regexp_replace(piece, r"[^\d+]", ""))
             .when(kind.isin("email", "mention") | kind.startswith("name:"), F.lower(piece)).otherwise(piece))


def _formatted(kind: Column, piece: Column, new: Column) -> Column:
    """A replaced core in the format of the mention: its separators, or its capitals."""
    digits = F.regexp_replace(new, r"\D", "")
    before = lambda k: F.length(F.regexp_replace(F.substring(piece, F.lit(1), k), r"\D", ""))
    woven = F.array_join(F.transform(F.split(piece, ""), lambda c, k: F.when(
        c.rlike(r"^\d$"), F.substring(digits, before(k) + 1, F.lit(1))).otherwise(c)), "")
    woven = F.concat(woven, F.substring(digits, before(F.length(piece)) + 1, F.length(digits)))
    capitals = kind.startswith("name:") & (piece == F.upper(piece)) & (F.length(piece) > 1)
    return F.when(kind.isin("phone", "card"), woven).when(capitals, F.upper(new)).otherwise(new)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, core, new) for distinct (kind, core), no two alike and none equal to an entity of the corpus.

    Entities whose surrogate is taken try again with the next attempt until none is.
    """
    state = materialize(entities.select("kind", "core", F.lit(0).alias("attempt")))
    while True:
        new = state.withColumn("new", surrogate(F.col("kind"), F.col("core"), F.col("attempt"), key))
        real = entities.select(F.col("kind").alias("kind2"), F.col("core").alias("core2"))
        place = F.row_number().over(Window.partitionBy("kind", "new").orderBy("attempt", "core"))
        clash = (place > 1) | F.col("core2").isNotNull()
        checked = materialize(new.join(real, F.expr("kind = kind2 and new = core2"), "left").withColumn("clash", clash))
        discard(state)
        if checked.where("clash").isEmpty():
            return checked.select("kind", "core", "new")
        state = materialize(checked.select("kind", "core", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt")))
        discard(checked)


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """(row, text, n_replaced) of every row; ``row`` holds its columns, ``text`` the text with surrogates.

    E-mail and IP addresses, telephone and card numbers, access keys, named
    secrets and names behind a title are replaced, and so is every other mention
    of such a name, or of a part of it, in the same text.  A surrogate keeps the kind,
    separators, length and capitals of what it replaces, a valid check digit, the
    country code, and the script and gender of a name.  Telephone numbers without
    ``+`` are found by the way their digits are grouped; groups with spaces only
    need a word such as "call" before them.  Mentions of one entity get one
    surrogate in all documents, and different entities get different ones.  Who
    has ``key`` can repeat the mapping.  Null texts stay null, repeated rows all
    stay, and texts of any length are searched whole.
    """
    text = F.col("_text")
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("_text"))
    hashes = [F.xxhash64(F.lit(seed), text).alias(f"_h{seed}") for seed in (1, 2)]
    rows = rows.select("*", *hashes)
    introduces = text.rlike(PATTERNS["name"])
    found = (F.when(introduces, F.regexp_extract_all(text, F.lit(_ANY_OR_MENTION), F.lit(0)))
              .otherwise(F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))))
    found = rows.where(_may_hold_entities(text)).select("_h1", "_h2", found.alias("found"))
    found = found.where(F.size("found") > 0).dropDuplicates(["_h1", "_h2"])
    found = found.select("_h1", "_h2", F.posexplode("found").alias("at", "raw"))
    parts = found.select("_h1", "_h2", "at", F.posexplode(_parts(F.col("raw"))).alias("nth", "part"))
    kind, piece = F.col("part.kind"), F.col("part.piece")
    parts = materialize(parts.select("_h1", "_h2", "at", "nth", kind.alias("kind"), piece.alias("piece"), _core(kind, piece).alias("core")))
    entities = materialize(parts.where("kind not in ('keep', 'mention')").select("kind", "core").distinct())
    mapping = assign_surrogates(entities, key)
    # Small sides are stored before they are joined: only then are very common keys split between tasks.
    names = materialize(parts.where("kind like 'name:%'").groupBy("_h1", "_h2", "core").agg(F.min("kind").alias("known")))
    known = F.when(F.col("kind") == "mention", F.coalesce("known", F.lit("keep"))).otherwise(F.col("kind"))
    parts = parts.join(names, ["_h1", "_h2", "core"], "left").withColumn("kind", known)
    new = F.when(F.col("new").isNull(), F.col("piece")).otherwise(_formatted(F.col("kind"), F.col("piece"), F.col("new")))
    in_order = F.sort_array(F.collect_list(F.struct("nth", "piece")))
    placed = (parts.join(mapping, ["kind", "core"], "left").select("_h1", "_h2", "at", "nth", "kind", new.alias("piece"))
                   .groupBy("_h1", "_h2", "at").agg(F.array_join(F.transform(in_order, lambda x: x.piece), "").alias("piece"),
                                                    F.max((F.col("kind") != "keep").cast("int")).alias("n")))
    # One text's entities in one row, like the text itself.
    texts = materialize(placed.groupBy("_h1", "_h2").agg(F.sort_array(F.collect_list(F.struct("at", "piece"))).alias("new"),
                                                         F.sum("n").alias("n")))
    between = F.when(introduces, F.split(text, _ANY_OR_MENTION, -1)).otherwise(F.split(text, _ANY, -1))
    whole = F.array_join(F.transform(between, lambda p, k: F.concat(p, F.coalesce(F.get("new", k)["piece"], F.lit("")))), "")
    # Other texts stay where they are.  A merge join keeps long lists of entities out of broadcasts.
    changed = rows.where(_may_hold_entities(text)).join(texts.hint("merge"), ["_h1", "_h2"], "left").select(
        "row", F.when(F.col("new").isNull(), text).otherwise(whole).alias("text"), F.coalesce("n", F.lit(0)).alias("n_replaced"))
    return changed.unionAll(rows.where(~_may_hold_entities(text)).select("row", text.alias("text"), F.lit(0).alias("n_replaced")))
