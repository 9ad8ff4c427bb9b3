"""Synthetic training examples for the built-in credential formats.

All values are random and none is a real credential. The formats follow those published by issuers.
"""

from collections.abc import Iterator
from random import Random

from martlet.llm.templates import fill_template

TEMPLATE_PARTS = {
    "word": ["{lower:2-9}"],
    "Word": ["{upper:1}{lower:2-9}"],
    "WORD": ["{upper:2-9}"],
    "step": [
        "{word}",
        "{word}",
        "{Word}{Word}",
        "{word}-{word}",
        "{Word}_{Word}",
        "{digit:1-6}",
    ],
}

CREDENTIAL_TEMPLATES = {
    "aws_key": ["AKIA{base32:16}", "ASIA{base32:16}"],
    "github_token": ["ghp_{base62:36}", "gho_{base62:36}", "ghs_{base62:36}"],
    "gitlab_token": ["glpat-{base64url:20}"],
    "google_key": ["AIza{base64url:35}"],
    "npm_token": ["npm_{base62:36}"],
    "sendgrid_key": ["SG.{base64url:22}.{base64url:43}"],
    "slack_token": [
        "xoxb-{digit:10-13}-{digit:10-13}-{base62:24}",
        "xoxp-{digit:10-13}-{digit:10-13}-{base62:24-32}",
    ],
    "stripe_key": [
        "sk_live_{base62:24-99}",
        "sk_test_{base62:24-99}",
        "rk_live_{base62:24}",
    ],
    "web_token": [
        "eyJ{base64url:17-40}.eyJ{base64url:20-80}.{base64url:43}",
        "eyJ{base64url:17-40}.eyJ{base64url:20-400}.{base64url:43}",
    ],
    "hex_key": ["{hex:32}", "{hex:40}", "{hex:64}", "{HEX:32}", "{HEX:40}", "{HEX:64}"],
    "random_key": ["{base62:32-64}", "{base64:40}", "{base64:43}=", "{base64:86}=="],
}

# Negative examples: long non-secret strings. A candidate must fit a credential format better.
NON_SECRET_TEMPLATES = {
    "word": ["{lower:16-40}", "{upper:1}{lower:16-40}", "{upper:16-40}"],
    "number": ["{digit:16-40}", "{digit:1-9}.{digit:12-40}"],
    "camel_case": [
        "{word}{Word}{Word}{Word}{Word}",
        "{Word}{Word}{digit:0-3}{Word}{Word}{Word}",
    ],
    "snake_case": [
        "{word}_{word}_{word}_{word}",
        "{word}-{word}-{word}-{word}-{digit:1-4}",
    ],
    "constant": ["{WORD}_{WORD}_{WORD}_{WORD}{digit:0-2}"],
    "path": [
        "/{step}/{step}/{step}/{step}.{lower:2-4}",
        "//{word}.{word}.{lower:3}/{step}/{step}",
    ],
    "uuid": ["{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}"],
}


def generate_synthetic_strings(
    samples_per_kind: int, seed: int
) -> Iterator[tuple[str, bool, str]]:
    """Yield (kind, is_secret, value) rows for each credential and non-secret format."""
    rng = Random(seed)
    for kind, templates in (CREDENTIAL_TEMPLATES | NON_SECRET_TEMPLATES).items():
        for i in range(samples_per_kind):
            yield kind, kind in CREDENTIAL_TEMPLATES, fill_template(
                templates[i % len(templates)], rng, TEMPLATE_PARTS
            )
