"""Synthetic labelled sentences for bootstrapping a PII detector without annotated data.

All values are randomly generated from templates.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.pii_candidates import has_valid_checksum
from tillhouse.operators.frames import literal_frame

# Character set for each template placeholder.
ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "&": "0123456789abcdef",
    "$": "0123456789ABCDEF",
    "*": string.ascii_letters + string.digits,
}
# Templates whose PII kind is identifiable without context.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~~~~ [at] ~~~~~~ [dot] com",
        "~~~.~~~~(at)~~~~~.org",
        "~~~~~ at ~~~~ dot net",
    ),
    "ip": (
        "2001:db8:&&&&:&&&:&&&&:&&:&&&&:&&&&",
        "2001:db8::&&&&:&&&",
        "fe80::&&&&:&&&&:&&&:&&&&",
    ),
    "card": (
        "37## ###### #####",
        "34#############",
        "4###############",
        "5###-####-####-####",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0## #######",
        "+# (###) ###-####",
    ),
    "ssn": ("###-##-####",),
    "iban": ("DE## #### #### #### #### ##", "FR" + "#" * 25, "ES" + "#" * 22),
    "secret": ("AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32),
}
# Templates that count as PII only when preceded by a context keyword.
AMBIGUOUS_TEMPLATES = {
    "email": ("~~~~~ at ~~~~~~.com",),
    "phone": ("##########", "### ### ###", "###-####", "########"),
    "ssn": ("#########",),
    "secret": ("&" * 19, "&" * 32, "&" * 40, "$" * 40, "*" * 10, "~~~~~~##", "*" * 24),
}
# Templates for PII values in a list, and for non-PII numbers next to them or in their own list.
LIST_TEMPLATES = {
    "card": (
        *UNAMBIGUOUS_TEMPLATES["card"],
        "4### #### #### ####",
        "5### #### #### ####",
        "6### #### #### ####",
    ),
    "phone": (*UNAMBIGUOUS_TEMPLATES["phone"][:-1], "(###) ### ####", "0## #### ####"),
}
NUMBER_TEMPLATES = (
    "#",
    "1#",
    "3#",
    "2##",
    "7##",
    "1###",
    "9###",
    "8####",
    "1#/2#",
    "#.##",
)
NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "1#.0#.19##",
    "0#/1#/20##",
    "19##-20##",
    "1#:3#:0#",
    "978-#-###-#####-#",
    "## ### ###",
    "#.###.###",
    "####.####",
    "#.#.####.##",
    "## ## ### # ## ###",
    "#####-####",
    "&&:&&:&&:&&:&&:&&",
    "&&&&&&&&-&&&&-4&&&-&&&&-&&&&&&&&&&&&",
    "~~~~~~_~~~~~~~_20##",
    "~~~~~~~~~",
    "1################",
    "1############",
    "9### #### #### ####",
    "RR##########",
    "^" * 18,
)
CUES = {
    "email": ("Email: ", "write to ", "contact ", "correo "),
    "ip": ("from IP ", "server ", "client address "),
    "card": ("card number ", "Visa ", "Karte: ", "carte ", "tarjeta "),
    "phone": ("Phone: ", "call me on ", "Tel. ", "mobile ", "téléphone ", "fax "),
    "ssn": ("SSN: ", "social security number "),
    "iban": ("IBAN ", "account ", "Konto: "),
    "secret": ("password=", 'token = "', "api_key: ", "secret=", "Passwort: ", "pwd="),
}
NON_PII_CUES = (
    "order ",
    "Invoice no. ",
    "ISBN ",
    "version ",
    "serial: ",
    "total ",
    "commit ",
    "sha1=",
    "checksum: ",
    "Note: ",
    "name=",
    "about ",
    "Rechnung ",
    "tracking number ",
    "id = ",
)
FILLER = (
    "the of and to in is was for with that please see und der la de en que les".split()
)
SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def generate_synthetic_examples(
    spark: SparkSession, n_rows: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``n_rows`` rows of ``text`` and ground-truth ``spans``, mixing PII and hard negatives."""
    rng = random.Random(seed)
    rows = [
        (_generate_sentence if index % 4 else _generate_number_list)(rng)
        for index in range(n_rows)
    ]
    return literal_frame(spark, rows, SCHEMA)


def _generate_sentence(chance: random.Random) -> tuple[str, list[dict]]:
    kind, draw = chance.choice(list(UNAMBIGUOUS_TEMPLATES)), chance.random()
    if draw < 0.3:
        cue = chance.choice(("", chance.choice(CUES[kind])))
        specs = [(kind, UNAMBIGUOUS_TEMPLATES[kind])]
    elif draw < 0.35:
        cue = ""
        specs = [
            (kind, UNAMBIGUOUS_TEMPLATES[kind])
            for kind in chance.sample(["phone", "card"], 2)
        ]
    elif draw < 0.55:
        kind = chance.choice(("phone", "secret", *AMBIGUOUS_TEMPLATES))
        cue = chance.choice(CUES[kind])
        specs = [(kind, AMBIGUOUS_TEMPLATES[kind])]
    else:
        templates = (
            AMBIGUOUS_TEMPLATES.get(kind, NON_PII_TEMPLATES)
            if draw < 0.8
            else NON_PII_TEMPLATES
        )
        cue = chance.choice(("", chance.choice(NON_PII_CUES)))
        specs = [(None, templates)]
    return _render_example(chance, cue, specs)


def _generate_number_list(chance: random.Random) -> tuple[str, list[dict]]:
    kind = chance.choice(list(LIST_TEMPLATES))
    draw = chance.random()
    length = chance.randint(1, 5)
    cue = chance.choice(("", chance.choice(CUES[kind])))
    distractor = [(None, NUMBER_TEMPLATES)]
    if draw < 0.2:
        specs = [(kind, [chance.choice(LIST_TEMPLATES[kind])])] * length
    elif draw < 0.6:
        kinds = [kind, *chance.choices(list(LIST_TEMPLATES), k=length - 1)]
        specs = [(kind, LIST_TEMPLATES[kind]) for kind in kinds]
        specs = (
            distractor * chance.randint(0, 2)
            + specs
            + distractor * chance.randint(0, 2)
        )
    elif draw < 0.65:
        cue = chance.choice(CUES["phone"])
        specs = distractor + [("phone", ["### ### ####"])] * length + distractor
    elif draw < 0.8:
        template = chance.choice(
            ("### ### ####", "### ### ###", chance.choice(AMBIGUOUS_TEMPLATES["phone"]))
        )
        cue = chance.choice(CUES["phone"])
        specs = [("phone", [template])] * length
    else:
        cue = chance.choice(("", chance.choice(NON_PII_CUES)))
        specs = chance.choice(
            (distractor, [(None, [chance.choice(NUMBER_TEMPLATES)])])
        ) * (3 * length)
    return _render_example(chance, cue, specs)


def _render_example(
    chance: random.Random, cue: str, specs: list[tuple]
) -> tuple[str, list[dict]]:
    text = " ".join(chance.choices(FILLER, k=4)) + " " + cue
    spans = []
    for kind, templates in specs:
        value = _generate_value(chance, kind, chance.choice(templates))
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value + " "
    return text + " ".join(chance.choices(FILLER, k=3)), spans


def _generate_value(chance: random.Random, kind: str | None, template: str) -> str:
    while True:
        value = "".join(chance.choice(ALPHABETS.get(char, char)) for char in template)
        if has_valid_checksum(kind, value):
            return value
