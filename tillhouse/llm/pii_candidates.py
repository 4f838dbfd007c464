"""Candidate span generation and feature extraction for PII detection.

Offsets are in code points, and end offsets are exclusive. All patterns run in linear time.
"""

import re
from collections.abc import Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
CONTEXT_CHARS = 32

# Strict patterns: matches that pass validation bypass the classifier. EMAIL also consumes words
# that aren't addresses, so the regex engine doesn't retry from each of their characters.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Loose patterns: the first capture group is the candidate span.
AT = r"(?:@| ?[\[(]at[\])] ?| at )"
DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
DOMAIN = rf"[\w-]{{1,63}}+(?:{DOT}\w{{2,63}}+){{1,4}}"
LOOSE_PATTERNS = (
    ("email", re.compile(rf"(?<![\w.+-])(?=([\w.+-]{{1,64}}+{AT}{DOMAIN}))")),
    (
        "ip",
        re.compile(r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"),
    ),
    (
        "iban",
        re.compile(r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
    ),
    (
        "secret",
        re.compile(r"(?<![\w-])(?=[\w-]{16})(?=[\w-]{0,63}?[0-9]|[A-Z]{16})([\w-]++)"),
    ),
    ("secret", re.compile(r"""[:=] ?["']?([^\s"',;]{6,64}+)(?![^\s"',;])""")),
)
NUMBER_RUN = re.compile(r"(?<!\w)[+(]?[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+")
NUMBER_PART = re.compile(r"[+(]?[0-9]++(?:[()./-]++[0-9]++)*+")
NUMBER_KINDS = {"phone": range(7, 16), "card": range(13, 20), "ssn": range(9, 10)}
MAX_DIGITS = max(counts[-1] for counts in NUMBER_KINDS.values())
# Text that doesn't match this prefilter can't contain any candidates.
PREFILTER_PATTERN = re.compile(r"[0-9@:=\[(]| dot | at [\w-]++\.\w|[A-Z]{16}")

# Common formats for each kind of PII.
TYPICAL_FORMATS = {
    "email": r"@|[\[(]at[\])]| dot ",
    "ip": "::|(:.*){7}",
    "card": "^[3-6][0-9]{3}([ -]?[0-9]{3,6}){2,4}$",
    "phone": r"^(\(\d{2,4}\) ?|\d{3}[.-])\d{3,4}[ .-]\d{4}$|^\+|^0\d{1,4}[ /]\d",
    "ssn": r"^\d{3}-\d{2}-\d{4}$",
    "iban": r"^[A-Z]{2}\d{2}",
    "secret": "^(AKIA|gh[pos]_|sk[-_]|xox[abp]-)",
}
# Common digit groupings, used to find a value's boundaries among adjacent numbers.
GROUPINGS = {
    "card": r"[2-6]\d{3}([ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{4,5}",
    "phone": r"(\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d( \d\d){4}|0\d\d (\d{7}|\d{4} \d{4})",
}
# Context keywords that precede each kind of PII, and those that precede non-PII numbers and codes.
CUES = {
    "email": "mail|write|contact|reach|courriel|correo",
    "ip": r"\bip|host|server|client|address",
    "card": "card|visa|amex|karte|carte|tarjeta",
    "phone": r"phone|\btel|tél|call|mobil|móvil|fax|handy",
    "ssn": "ssn|social security",
    "iban": "iban|account|konto|compte|cuenta",
    "secret": "passw|pwd|secret|token|key|bearer|kennwort|mot de passe|contraseña",
}
NON_PII_CUES = (
    "order|invoice|isbn|version|serial|tracking|total|price|commit|sha|md5|checksum|date|time|page|"
    "part|mac|rechnung|commande|pedido"
)

CANDIDATE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "certain": pa.bool_(),
        "checksum": pa.bool_(),
        "in_step": pa.bool_(),
        "lead": pa.string(),
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
    }
)
PART = pa.struct(
    {"start": pa.int32(), "text": pa.string(), "spans": pa.list_(CANDIDATE)}
)


def digits_of(value: str) -> str:
    """Return only the ASCII digits in ``value``."""
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether a card number passes the Luhn check."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN passes the mod-97 check."""
    rotated = (iban[4:] + iban[:4]).replace(" ", "")
    return int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1


def has_valid_checksum(kind: str, value: str) -> bool:
    """Return whether a value's checksum is valid. Kinds without a checksum always pass."""
    if kind == "iban":
        return passes_mod_97(value)
    return kind != "card" or passes_luhn(digits_of(value))


def _is_octet(digits: str) -> bool:
    return int(digits.lstrip("0")[:4] or 0) <= 255


def find_strict_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield strict matches for emails, IPv4 addresses, cards and international phone numbers.

    Each kind's matches are leftmost and non-overlapping. Matches that fail validation aren't retried.
    """
    rules = (
        ("email", EMAIL, lambda value: "@" in value),
        ("ip", IP, lambda value: all(map(_is_octet, value.split(".")))),
        (
            "card",
            CARD,
            lambda value: 16 <= len(digits := digits_of(value)) <= 19
            and passes_luhn(digits),
        ),
        ("phone", PHONE, lambda value: 8 <= len(digits_of(value)) <= 15),
    )
    for kind, pattern, is_valid in rules if "@" in text else rules[1:]:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_loose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield candidate PII spans. They may overlap, and most are false positives."""
    for kind, pattern in LOOSE_PATTERNS:
        yield from ((kind, *match.span(1)) for match in pattern.finditer(text))
    for run in NUMBER_RUN.finditer(text):
        # Numbers may be adjacent, so a value can start and end at any part. Each part has at least
        # one digit, so a value spans at most MAX_DIGITS parts.
        parts = [part.span() for part in NUMBER_PART.finditer(text, *run.span())]
        digit_counts = [len(digits_of(text[start:end])) for start, end in parts]
        for index, (start, _) in enumerate(parts):
            window = slice(index, index + MAX_DIGITS)
            for (_, end), count in zip(parts[window], accumulate(digit_counts[window])):
                kinds = (
                    kind for kind, counts in NUMBER_KINDS.items() if count in counts
                )
                yield from ((kind, start, end) for kind in kinds)


def candidate_parts(text: Column) -> Column:
    """Split text into parts, each with one cluster of overlapping candidates in ``spans``.

    Parts can be redacted independently. ``text`` must not be null. Returns an empty array if there
    are no candidates.
    """

    @F.arrow_udf(from_arrow_type(pa.list_(PART)))
    def generate_candidates(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_split_into_parts(text.as_py()) for text in texts], pa.list_(PART)
        )

    return generate_candidates(text)


def _split_into_parts(text: str) -> list[tuple]:
    if not PREFILTER_PATTERN.search(text):
        return []
    strict_spans = set(find_strict_spans(text))
    clusters = []
    ends = [0]
    runs = {
        (kind, part.start()): run.span()
        for run in NUMBER_RUN.finditer(text)
        for part in NUMBER_PART.finditer(text, *run.span())
        for kind in NUMBER_KINDS
    }
    for span in sorted(
        strict_spans.union(find_loose_spans(text)), key=lambda span: (span[1:], span[0])
    ):
        kind, start, end = span
        if start >= ends[-1]:
            clusters.append([])
            ends.append(end)
        ends[-1] = max(ends[-1], end)
        context = (
            text[max(0, start - CONTEXT_CHARS) : start],
            text[start:end],
            text[end : end + 2],
        )
        checksum_valid = has_valid_checksum(kind, text[start:end])
        # Same-format values in a list divide the run evenly, and its left context applies to all.
        run_start, run_end = runs.get((kind, start), (start, end))
        stride = end - start + 1
        is_aligned = (start - run_start) % stride == (run_end - end) % stride == 0
        run_context = text[max(0, run_start - CONTEXT_CHARS) : run_start]
        clusters[-1].append(
            (
                *span,
                span in strict_spans,
                checksum_valid,
                is_aligned,
                run_context,
                *context,
            )
        )
    bounds = pairwise([*ends[:-1], len(text)])
    return [
        (start, text[start:end], cluster)
        for (start, end), cluster in zip(bounds, clusters)
    ]


def features(candidate: Column) -> Column:
    """Build the numeric feature array for a candidate's format and context."""
    kind = candidate["kind"]
    value = candidate["value"]
    before = candidate["before"]

    def has_cue(cues: str) -> Column:
        return F.lower(candidate["lead"]).rlike(_build_cue_pattern(cues))

    has_kind_cue = F.lit(False)
    matches_format = F.lit(False)
    for name in KINDS:
        has_kind_cue = F.when(kind == name, has_cue(CUES[name])).otherwise(has_kind_cue)
        matches_format = F.when(
            kind == name, value.rlike(TYPICAL_FORMATS[name])
        ).otherwise(matches_format)
    matches_grouping = F.lit(False)
    for name, pattern in GROUPINGS.items():
        matches_grouping = F.when(
            kind == name, value.rlike(f"^({pattern})$")
        ).otherwise(matches_grouping)
    count_patterns = ("[0-9]", "[0-9]+", "[A-Z]", "[a-z]", " ", "-", r"\.", ":")
    shape_patterns = ("^[+(0]", "^[0-9a-fA-F-]+$", r"\b(19|20)[0-9]{2}\b")
    feature_cols = [
        *(kind == name for name in KINDS),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in count_patterns),
        *(value.rlike(pattern) for pattern in shape_patterns),
        F.length(value),
        matches_format,
        candidate["checksum"],
        candidate["in_step"],
        matches_grouping & candidate["checksum"],
        has_kind_cue,
        has_cue(NON_PII_CUES),
        before.rlike("[0-9)] ?$") | candidate["after"].rlike("^ ?[(0-9]"),
    ]
    return F.array(*(feature.cast("double") for feature in feature_cols))


def _build_cue_pattern(cues: str) -> str:
    """Build a regex that matches a context keyword in the last three words."""
    return rf"({cues})\S*(\s+\S+){{0,2}}\s*$"
