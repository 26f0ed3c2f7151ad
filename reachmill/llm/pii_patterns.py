"""Java regular expressions and name lists for PII detection."""

from dataclasses import dataclass

# Common given names by gender and script. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    ("female", "Latin"): (
        "Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Claudia Elena Elizabeth Emily Emma Fatima "
        "Hannah Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria Marie Mary "
        "Monika Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan"
    ).split(),
    ("male", "Latin"): (
        "Ahmed Alejandro Andreas Andrew Anthony Antonio Carlos Charles Christopher Daniel David Edward François "
        "George Hans Henry Jacques James Javier John Joseph José Juan Klaus Luis Manuel Matthew Michael Miguel "
        "Mohammed Nicolas Paul Peter Pierre Rahul Richard Robert Stefan Thomas William"
    ).split(),
    (
        "female",
        "Cyrillic",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "male",
        "Cyrillic",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("female", "Greek"): "Αικατερίνη Αναστασία Βασιλική Ελένη Μαρία Σοφία".split(),
    (
        "male",
        "Greek",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics that precede a name.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Surname suffixes that indicate gender or language, and are therefore preserved in surrogates.
SURNAME_SUFFIXES = (
    "ova eva ska ski ov ev son sen dóttir ez a ова ева ина ская ский ов ев ин ко а я "
    "όπουλος οπούλου ος ης ου η"
).split()

# (character class, replacement alphabet) pairs. The first matching class is used.
ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхчш"),
    ("[αεηιουωάέήίόύώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsArabic}", "بتجحدرزسشصعفقكلمنهوي"),
    (r"\p{IsHebrew}", "אבגדהוזחטילסעקרשת"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵吴周明华文平安林"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)
HEX_ALPHABETS = (("[0-9]", "0123456789"), ("[a-f]", "abcdef"))

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_SECRET_ASSIGNMENT = r"""(?=[A-Za-z_+/-]{0,254}+\d)(?<=(?i:token|secret|password|key)["']? ?[=:] ?["']?)"""
_KEY_PREFIX = "AKIA|gh[pousr]_|sk-|[sr]k_(?:live|test)_|xox[abprs]-"


@dataclass(frozen=True)
class PiiType:
    """A PII entity type: its detection regex, and regexes for its non-identifying prefix (`head`) and suffix (`tail`).

    For a `formatted` type, mentions that differ only in spaces and punctuation refer to the same entity.
    """

    name: str
    pattern: str
    head: str = ""
    tail: str = ""
    formatted: bool = False


EMAIL = PiiType(
    "email",
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    tail=r"(?:(?<=[@.])example)?\.\p{L}+",
)
IPV4 = PiiType("ipv4", rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)")
IPV6 = PiiType(
    "ipv6",
    rf"(?=[23Ff]\p{{XDigit}}{{3}}:)(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})",
    head="....",
)
CARD = PiiType(
    "card",
    r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    head=r"\d",
    formatted=True,
)
IBAN = PiiType(
    "iban",
    r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?",
    head="....",
    formatted=True,
)
SSN = PiiType("ssn", r"\d{3}-\d{2}-\d{4}", formatted=True)
PHONE = PiiType(
    "phone",
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}",
    head=r"\+[17]|\+\d\d|0",
    formatted=True,
)
SECRET = PiiType(
    "secret",
    rf"(?:{_KEY_PREFIX})[\w-]{{16,}}+|{_SECRET_ASSIGNMENT}[\w+/-]{{12,}}+",
    head=_KEY_PREFIX,
)

# Full names are matched first; each name part is then treated as a separate entity wherever it recurs.
_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_NAME_WORD = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.? "
NAME = PiiType(
    "name",
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}})"
    rf"(?:(?:{TITLE_PATTERN}){{1,3}}(?:{_NAME_WORD} )?|(?<given>{_GIVEN_NAME_PATTERN}) (?!\k<given>)(?:(?:{_GIVEN_NAME_PATTERN}|\p{{Lu}}\.) )?)"
    rf"{_NAME_WORD}",
    tail=rf"(?<=...)(?:{'|'.join(SURNAME_SUFFIXES)})",
)

# Types that can be identified by format alone, in order of precedence.
STRUCTURED_PII_TYPES = (EMAIL, IPV4, IPV6, CARD, IBAN, SSN, PHONE)
PII_TYPES = (*STRUCTURED_PII_TYPES, SECRET, NAME)
