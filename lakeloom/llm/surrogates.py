"""Personal data replaced by surrogates that keep its type, format and identity.

A surrogate comes from a keyed permutation of all strings of the same shape:
each digit stays a digit, each letter a letter of its script and case, and
punctuation stays. A permutation never maps two values to one, so different
people stay different, and the same value has the same surrogate in every
document. Given names come from short lists by gender and script instead, where
two names could meet; those collisions are found over the whole corpus and the
later names drawn again until none is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.common import checkpointed, map_rows
from lakeloom.llm.given_names import FEMALE, MALE
from lakeloom.operators.joins import broadcast_if_bounded

#: Runs of characters that stand for one another: (first character, how many).
ALPHABETS = [("0", 10), ("A", 26), ("a", 26), ("À", 23), ("Ø", 7), ("à", 23), ("ø", 8), ("Α", 17), ("α", 25), ("А", 32), ("а", 32), ("一", 20000)]
VOWELS = "aeiou"
CONSONANTS = "bcdfghjklmnpqrstvwxyz"
ROUNDS = 8

FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "Госпожа"]
MALE_TITLES = ["Mr", "Herr", "Señor", "Sr", "Monsieur", "Господин"]
OTHER_TITLES = ["Dr", "Prof"]
GIVEN_NAMES = {
    ("female", "latin"): "Alice Anna Clara Elena Emma Eva Greta Helen Ida Julia Laura Lena Lucia Maria Nina Nora Olga Paula Rosa Sofia".split(),
    ("male", "latin"): "Adam Albert Anton Bruno Carl Daniel David Emil Felix Hugo Ivan Jonas Leo Lucas Martin Oscar Otto Paul Simon Victor".split(),
    ("female", "cyrillic"): "Анна Вера Елена Ирина Лидия Мария Нина Ольга София Юлия".split(),
    ("male", "cyrillic"): "Антон Борис Виктор Денис Иван Максим Олег Павел Роман Юрий".split(),
}
#: Names that mark a person: far more than surrogates are drawn from.
GENDERS = dict.fromkeys(FEMALE, "female") | dict.fromkeys(MALE, "male")
GENDERS |= {name: gender for (gender, _), names in GIVEN_NAMES.items() for name in names}

TITLES = "|".join(map(re.escape, FEMALE_TITLES + MALE_TITLES + OTHER_TITLES))
KNOWN = "|".join(  # by first letter, so that most words fail at once
    f"{first}(?:{'|'.join(name[1:] for name in GENDERS if name[0] == first)})" for first in sorted({name[0] for name in GENDERS})
)
SMALL = "".join(ch for ch in map(chr, range(0x530)) if ch.islower())
CAPITAL = rf"[^\W\d_{SMALL}]"
#: Words that make a given name before them the name of a place.
PLACES = "Station|Street|Road|Avenue|Square|Park|Falls|Island|Lake|County|Hall|Bridge|Airport|University|Hospital|Straße|Platz|Bahnhof"
WORD = rf"{CAPITAL}[^\W\d_]+(?:-{CAPITAL}[^\W\d_]+)?"
PERSON = re.compile(
    rf"\b(?={CAPITAL})(?:(?P<title>{TITLES})\b\.? (?:(?P<given>{WORD}) (?={WORD}))?|(?P<known>{KNOWN}) (?!(?:{PLACES})\b))(?P<surname>{WORD})"
)
EMAIL = r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+"
COUNTRY = re.compile(r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
INTERNATIONAL = r"\+\d(?:[ .()/-]{0,2}\d){7,14}"  # in any groups or none
BRACKETED = r"\(\d{2,4}\)[ .-]\d{3,4}[ .-]\d{2,5}"
NATIONAL = "|".join([
    r"\d{2,4}[ .-]\d{3,4}[ .-]\d{2,5}",
    r"(?:0\d{1,4}|\d{3})(?:[ .-]\d{2}){3,5}",  # groups of two digits
    r"0\d{1,4}[ ./-]\d{5,8}",
    r"0\d{8,11}|[2-9]\d\d[2-9]\d{6}|[67]\d{8}",  # without separators
])
#: Words that tell a phone number from any other number.
PHONE_WORDS = "call|dial|ring|phone|telephone|tel|mobile|cell|fax|sms|whatsapp|hotline|telefon|mobil|handy|anruf|rufnummer|teléfono|móvil|llame|llamar|téléphone|tél|portable|appelez|appeler|телефон|тел|звоните"
ENTITY = re.compile(
    rf"(?P<email>{EMAIL})"
    r"|\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\b[\"']?\s*[:=]\s*[\"']?(?P<secret>[\w+/=-]{8,})"
    r"|(?<![\d.])(?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?![\d.]*\d)"
    r"|\b(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)\b"
    r"|(?<![\w.])(?P<card>\d(?:[ -]?\d){12,18})(?![\w]|\.\d)"
    rf"|(?<![\w.])(?P<phone>{INTERNATIONAL}|{BRACKETED})(?![\w]|\.\d)"
    rf"|\b(?:{PHONE_WORDS})\b[^\d\n@+(]{{0,15}}(?<![\w.])(?!\d(?:[ -]?\d){{12}})(?P<national>{NATIONAL})(?![\w]|\.\d)",
    re.IGNORECASE,
)


def alphabet(ch: str, spoken: bool) -> tuple[str, int, int] | None:
    """(characters, how many, position of ``ch``); ``spoken`` keeps vowels apart."""
    for first, size in ALPHABETS:
        at = ord(ch) - ord(first)
        if 0 <= at < size:
            letters = "".join(map(chr, range(ord(first), ord(first) + size))) if size < 100 else ""
            if spoken and ch.lower() in VOWELS + CONSONANTS:
                group = VOWELS if ch.lower() in VOWELS else CONSONANTS
                letters = group if ch.islower() else group.upper()
                at, size = letters.index(ch), len(letters)
            return letters or first, size, at
    return None


class Surrogates:
    """Keyed surrogates by type."""

    def __init__(self, key: bytes):
        self.key = key

    def draw(self, *parts: object) -> int:
        return int.from_bytes(blake2b(repr(parts).encode(), key=self.key[:64], digest_size=64).digest(), "big")

    def permute(self, kind: str, value: int, low: int, high: int) -> int:
        """A keyed permutation of ``[0, low * high)``: an alternating Feistel network."""
        a, b = divmod(value, low)
        for turn in range(ROUNDS):
            if turn % 2:
                a = (a + self.draw(kind, turn, low, high, b)) % high
            else:
                b = (b + self.draw(kind, turn, low, high, a)) % low
        return a * low + b

    def same_shape(self, kind: str, text: str, spoken: bool = False) -> str:
        """Another string of the same shape."""
        found = [alphabet(ch, spoken) for ch in text]
        used = [x for x in found if x]
        sizes = [size for _, size, _ in used]
        low = high = 1
        value = 0
        for i, (_, size, at) in enumerate(used):
            value = value * size + at
            if i < len(used) // 2:
                high *= size
            else:
                low *= size
        shape = "".join(x[0][0] if x else ch for x, ch in zip(found, text, strict=True))
        value = self.permute(f"{kind} {shape}", value, low, high)
        digits = []
        for size in reversed(sizes):
            value, digit = divmod(value, size)
            digits.append(digit)
        return "".join(
            (x[0][d] if len(x[0]) > 1 else chr(ord(x[0]) + d)) if x and (d := digits.pop()) >= 0 else ch
            for x, ch in zip(found, text, strict=True)
        )

    def email(self, text: str) -> str:
        name, _, domain = text.rpartition("@")
        *hosts, top = domain.split(".")
        return f"{self.same_shape('email', name)}@{self.same_shape('domain', '.'.join(hosts))}.{top}"

    def secret(self, text: str) -> str:
        if re.fullmatch("[0-9a-f]+", text):  # hexadecimal stays so
            half = len(text) // 2
            return f"{self.permute('hex', int(text, 16), 16 ** (len(text) - half), 16**half):0{len(text)}x}"
        return self.same_shape("secret", text)

    def ip(self, text: str) -> str:
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255:
            return text  # a version number, say
        value = self.permute("ip", int.from_bytes(bytes(parts), "big"), 1 << 16, 1 << 16)
        return ".".join(map(str, value.to_bytes(4, "big")))

    def card(self, text: str) -> str:
        """Numbers with a valid check digit get one again."""
        if luhn(text) % 10:
            return self.same_shape("card", text)
        body = self.same_shape("checked card", text[:-1])
        return body + str(-luhn(body + "0") % 10)

    def iban(self, text: str) -> str:
        body = self.same_shape("iban", text[4:])
        moved = body.replace(" ", "").upper() + text[:2].upper() + "00"
        return f"{text[:2]}{98 - int(''.join(str(int(ch, 36)) for ch in moved)) % 97:02d}{body}"

    def phone(self, text: str) -> str:
        country = COUNTRY.match(text)
        end = country.end() if country else 0
        return text[:end] + self.same_shape(f"phone {text[:end]}", text[end:])

    national = phone

    def given_name(self, name: str, gender: str, attempt: int) -> str:
        """A given name of the same gender and script; longer ones from later attempts."""
        script = "cyrillic" if re.search("[А-я]", name) else "latin"
        names = GIVEN_NAMES[gender, script]
        turn = self.draw("given", name, gender, attempt)
        drawn = []
        for _ in range(1 + (attempt + 3) // 4):
            turn, at = divmod(turn, len(names))
            drawn.append(names[at])
        return "-".join(drawn)


def luhn(text: str) -> int:
    digits = [int(ch) for ch in reversed(text) if ch.isdigit()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits))


def person_gender(match: re.Match) -> str:
    """From the title, else from the given name, else by an even draw over its letters."""
    title, given = match["title"], match["given"] or match["known"] or ""
    if title in FEMALE_TITLES or title in MALE_TITLES:
        return "female" if title in FEMALE_TITLES else "male"
    return GENDERS.get(given) or ("female" if given[-1:] in ("a", "e", "а", "я") else "male")


def given_name_surrogates(names: DataFrame, surrogates: Surrogates) -> DataFrame:
    """(name, gender, surrogate) without two names of a gender sharing a surrogate.

    All names draw; of those that meet, the first in order keeps its draw and the
    others draw again, from ever more combinations, until every name stands alone.
    """

    def redraw(rows: Iterator[tuple]) -> Iterator[tuple]:
        for name, gender, attempt in rows:
            yield name, gender, attempt, surrogates.given_name(name, gender, attempt)

    kinds = {"name": "string", "gender": "string", "attempt": "int", "surrogate": "string"}
    drawn = checkpointed(map_rows(names.distinct().withColumn("attempt", F.lit(0)), redraw, kinds))
    while True:
        # An earlier attempt keeps its surrogate, so settled names stay as they are.
        first = drawn.groupBy("surrogate").agg(F.min(F.struct("attempt", "name", "gender")).alias("keeper"))
        met = drawn.join(first, "surrogate").withColumn("again", F.struct("attempt", "name", "gender") != F.col("keeper"))
        if not met.where("again").limit(1).count():
            return drawn.select("name", "gender", "surrogate")
        step = met.select("name", "gender", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))
        drawn = checkpointed(map_rows(step, redraw, kinds))


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """doc_id, text with surrogates, and n_replaced for every row of ``docs`` (doc_id, text).

    Found are e-mail and IP addresses, phone, card and account numbers, secrets given
    after a name like ``token``, and people named with a title or a common given name. A number
    without ``+`` or a bracketed area code counts as a phone number only after a word like "call".
    Wherever the same text has a found person's given name or surname again, alone or
    not, it gets the same surrogate. Everything else is left as it is. ``key`` decides the surrogates: keep it to get
    the same ones again, throw it away to make them final. Null texts stay null with
    0; repeated rows are all returned; other columns are ignored.
    """
    surrogates = Surrogates(key)

    def find_names(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            found = {(m["given"] or m["known"], person_gender(m)) for m in PERSON.finditer(text or "")}
            for name, gender in found:
                if name:
                    yield doc_id, name, gender

    texts = docs.select("doc_id", "text")
    mentions = checkpointed(map_rows(texts, find_names, {"doc_id": "long", "name": "string", "gender": "string"}))
    names = given_name_surrogates(mentions.select("name", "gender"), surrogates)
    per_doc = (
        mentions.join(names, ["name", "gender"])
        .groupBy(F.col("doc_id").alias("_doc_id"))
        .agg(F.collect_set(F.concat_ws("\t", "name", "gender", "surrogate")).alias("names"))
    )
    with_names = texts.join(broadcast_if_bounded(per_doc), texts["doc_id"].eqNullSafe(F.col("_doc_id")), "left")

    def surname(name: str) -> str:
        return surrogates.same_shape("surname", name, spoken=True)

    def replace(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, names in rows:
            count = 0
            given = {tuple(x.split("\t")[:2]): x.split("\t")[2] for x in names or []}

            def entity(match: re.Match) -> str:
                nonlocal count
                kind = match.lastgroup
                value = match[kind]
                new = getattr(surrogates, kind)(value)
                count += new != value
                return match[0][: match.start(kind) - match.start()] + new + match[0][match.end(kind) - match.start() :]

            def person(match: re.Match) -> str:
                nonlocal count
                count += 1
                found = match["given"] or match["known"]
                start = match.start("given") if match["given"] else match.start("known") if match["known"] else match.start("surname")
                new = given[found, person_gender(match)] + " " if found else ""
                return match[0][: start - match.start()] + new + surname(match["surname"])

            def people(text: str) -> str:
                """All people in one pass, so that no surrogate is taken for a name."""
                found = list(PERSON.finditer(text))
                if not found:
                    return text
                known = {m["given"] or m["known"]: given[m["given"] or m["known"], person_gender(m)] for m in found if m["given"] or m["known"]}
                known |= {m["surname"]: surname(m["surname"]) for m in found}
                names = "|".join(sorted(known, key=len, reverse=True))
                again = re.compile(rf"{EMAIL}|\b(?:{names})\b") if "@" in text else re.compile(rf"\b(?:{names})\b")

                def mention(match: re.Match) -> str:
                    nonlocal count
                    count += match[0] in known
                    return known.get(match[0], match[0])

                parts, at = [], 0
                for m in found:
                    parts += again.sub(mention, text[at : m.start()]), person(m)
                    at = m.end()
                return "".join(parts) + again.sub(mention, text[at:])

            if text:
                text = people(text)
                if "@" in text or DIGIT_OR_SECRET.search(text):
                    text = ENTITY.sub(entity, text)
            yield doc_id, text, count

    return map_rows(with_names.select("doc_id", "text", "names"), replace, {"doc_id": "long", "text": "string", "n_replaced": "int"})


DIGIT_OR_SECRET = re.compile(r"\d\D{0,3}\d|[:=]\s*[\"']?[\w+/=-]{8}")
