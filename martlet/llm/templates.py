"""Generate synthetic example strings from format templates."""

import re
import string
from collections.abc import Mapping, Sequence
from random import Random

ALPHABETS = {
    "digit": string.digits,
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "base64url": string.ascii_letters + string.digits + "-_",
}
PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)(?::(\d+)(?:-(\d+))?)?\}")


def fill_template(
    template: str, rng: Random, choices: Mapping[str, Sequence[str]]
) -> str:
    """Expand placeholders: `{digit:2-4}` to 2-4 random digits, `{name}` to one of its `choices`."""

    def expand_placeholder(match: re.Match) -> str:
        name, min_length, max_length = match.groups()
        if min_length is None:
            return fill_template(rng.choice(choices[name]), rng, choices)
        length = rng.randint(int(min_length), int(max_length or min_length))
        return "".join(rng.choices(ALPHABETS[name], k=length))

    return PLACEHOLDER_PATTERN.sub(expand_placeholder, template)
