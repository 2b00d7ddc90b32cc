"""Synthetic annotated sentences for training the default PII detector. All values are randomly generated."""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources.tables import create_local_dataframe

SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Alphabet for each template placeholder. A trailing `=` is a valid Luhn check digit, and a trailing `!` an invalid one.
_ALPHABETS = {
    "#": string.digits,
    "^": "23456789",
    "~": string.ascii_lowercase,
    "$": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "&": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}

_NEUTRAL_PREFIXES = ("", "", "see ", "at ")
_REFERENCE_PREFIXES = (
    "order ",
    "invoice no. ",
    "serial ",
    "part ",
    "ref ",
    "ISBN ",
    "ticket id ",
)
_WORD_TEMPLATES = (
    "~" * 8,
    "~" * 10,
    "~" * 14,
    "$~~~~~~~~",
    "$~~~~~~~~~~~~",
    "~~~~~~~~_~~",
    "~~~~-~~~~~~",
    "~~~~~$~~~~~",
)

# Each entry is (PII type or None for a hard negative, value templates, prefixes, suffixes).
_EXAMPLE_FAMILIES = (
    (
        "email",
        ("~~~~~.##@~~~~#.example.com", "~~~~@example.org"),
        (*_NEUTRAL_PREFIXES, "mail ", "contact: "),
        ("",),
    ),
    (
        "email",
        (
            "~~~~~ [at] ~~~~ [dot] org",
            "~~~.~~~~(at)example.com",
            "~~~~ (at) ~~~ (dot) net",
        ),
        _NEUTRAL_PREFIXES,
        ("",),
    ),
    (
        "ip",
        ("1##.^#.1##.^#", "^#.#.^#.1##"),
        (*_NEUTRAL_PREFIXES, "host ", "client ip "),
        ("",),
    ),
    (
        "ip",
        (
            "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%",
            "2001:db8::%%%%:%%%",
            "fe80::%%%%:%%%%:%%%",
        ),
        ("", "host "),
        ("",),
    ),
    (
        "card",
        ("4##############=", "5### #### #### ###=", "4###-####-####-###="),
        (*_NEUTRAL_PREFIXES, "card "),
        ("", " 12 27"),
    ),
    (
        "card",
        ("37## ###### ####=", "34############=", "4###.####.####.###="),
        ("", "card ", "amex no. "),
        ("",),
    ),
    (
        "phone",
        ("+1 (^##) 555-####", "+44 ^# #### ####", "+49 ^## #######"),
        (*_NEUTRAL_PREFIXES, "tel. "),
        ("", " 2048 1024 512"),
    ),
    (
        "phone",
        ("(^##) 555-####", "^##-555-####", "(0^#) #### ####"),
        (*_NEUTRAL_PREFIXES, "call ", "phone: "),
        ("",),
    ),
    (
        "phone",
        ("^##.555.####", "0^# #### ####", "0^## ### ###", "^## ### ####"),
        ("call ", "tel. ", "mobile: "),
        ("",),
    ),
    (
        "national_id",
        ("9##-##-####", "^##-00-####"),
        ("", "SSN ", "social security number ", "taxpayer: "),
        ("",),
    ),
    (
        "secret",
        ("%" * 18, "%" * 32, "%" * 40, "*" * 24),
        ('token = "', 'secret: "', 'api_key="'),
        ('"',),
    ),
    (
        "secret",
        ("%" * 18, "%" * 40, "*" * 12, "~~~~~~##", "*" * 32),
        ("password=", "passwd: ", "token="),
        ("",),
    ),
    (
        "secret",
        ("AKIA" + "&" * 16, "ghp_" + "*" * 36, "sk-#" + "*" * 31),
        (*_NEUTRAL_PREFIXES, "key "),
        ("",),
    ),
    (
        "secret",
        _WORD_TEMPLATES,
        ("password=", "passwd=", "pwd=", "password = ", "DB_PASSWORD="),
        ("",),
    ),
    (
        "secret",
        ("$~~~~~##", "~~~~#~~~#~", "*" * 15 + "#", "%" * 32),
        ("Password: ", "secret: ", "API key: "),
        ("",),
    ),
    (
        None,
        _WORD_TEMPLATES,
        (
            "Key: ",
            "primary key: ",
            "the secret: ",
            "Token: ",
            "password: ",
            "key=",
            "sort key = ",
        ),
        ("",),
    ),
    (
        None,
        ("^##.^##.^##.9##", "#.#.9##.####", "##.#.####.##"),
        (*_NEUTRAL_PREFIXES, "version "),
        ("",),
    ),
    (None, ("1#:3#:2#", "#:1#:4#", "%%:%%:%%:%%:%%:%%"), _NEUTRAL_PREFIXES, ("",)),
    (
        None,
        (
            "###############!",
            "4##############!",
            "#### #### #### ###!",
            "##############!",
        ),
        _NEUTRAL_PREFIXES + _REFERENCE_PREFIXES,
        ("",),
    ),
    (
        None,
        ("978-#-####-####-#", "16###########", "19## 19## 20## 20##", "#" * 24),
        _NEUTRAL_PREFIXES + _REFERENCE_PREFIXES,
        ("",),
    ),
    (
        None,
        ("^##-###-####", "^#-####-####", "^##-##-####", "^#### ######"),
        _REFERENCE_PREFIXES,
        ("",),
    ),
    (
        None,
        ("^# ### ###", "^##.###.###", "^## ### ###", "+^.##", "+^ ###"),
        (*_NEUTRAL_PREFIXES, "total "),
        ("", " USD", " units"),
    ),
    (
        None,
        ("%" * 32, "%" * 40, "%" * 64),
        (*_NEUTRAL_PREFIXES, "commit ", "checksum: ", "md5=", "sha1 "),
        ("",),
    ),
    (
        None,
        (
            "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
            "~~~~~~_~~~~~~~_20##_~~~~",
            "~~~~-~~~~~~-~~~-~~~~~-##",
        ),
        _NEUTRAL_PREFIXES,
        ("",),
    ),
    (
        None,
        ("~" * 8, "~" * 13, "&~~~~~~~~~", "~~~~~_~~~~#", "20##-0#-1#", "#" * 9),
        ("note: ", "mode=", "size = ", "id="),
        ("",),
    ),
)


def generate_annotated_examples(
    spark: SparkSession, per_family: int = 100, seed: int = 0
) -> DataFrame:
    """Generate sentences of filler words around one PII value or hard negative, with their ground-truth spans."""
    rng = random.Random(seed)
    examples = []
    for kind, templates, prefixes, suffixes in _EXAMPLE_FAMILIES * per_family:
        head = f"{_random_filler(rng)} {rng.choice(prefixes)}".lstrip()
        value = _random_value(rng, rng.choice(templates))
        tail = (
            rng.choice(suffixes)
            + rng.choice((" ", " ", ", ", ". ", "\n"))
            + _random_filler(rng)
        )
        spans = (
            [{"kind": kind, "start": len(head), "end": len(head) + len(value)}]
            if kind
            else []
        )
        examples.append({"text": head + value + tail, "spans": spans})
    return create_local_dataframe(spark, examples, SCHEMA)


def _random_filler(rng: random.Random) -> str:
    return " ".join(
        _random_value(rng, "~" * rng.randint(2, 9)) for _ in range(rng.randint(0, 4))
    )


def _random_value(rng: random.Random, template: str) -> str:
    value = "".join(rng.choice(_ALPHABETS.get(char, char)) for char in template)
    if template[-1] not in "=!":
        return value
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return value[:-1] + str(
        (-luhn_sum + (rng.randint(1, 9) if template[-1] == "!" else 0)) % 10
    )
