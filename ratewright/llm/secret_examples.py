"""Generate synthetic training examples for the secret tagger.

Corpora have no secret labels, and real secrets are too rare and too sensitive to train on. Instead, random
credentials in well-known formats are inserted into corpus passages, along with hard negatives that resemble secrets.
"""

import random
import re
import string
from collections.abc import Sequence

# In a template, <a:8-16> expands to 8 to 16 random characters from alphabet `a`, and <w> to a word from the corpus.
_ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "d": string.digits,
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "p": string.ascii_letters + string.digits + "!#$%&*@",
    "u": string.ascii_letters + string.digits + "-_",
    "U": string.ascii_uppercase + string.digits,
}
_PLACEHOLDER_PATTERN = re.compile(r"<(\w)(?::(\d+)(?:-(\d+))?)?>")

# Credentials identifiable by their prefix in any context.
PREFIXED_SECRET_TEMPLATES = (
    "AIza<u:35>",
    "ASIA<U:16>",
    "eyJ<u:17-33>.eyJ<u:30-60>.<u:43>",
    "ghp_<a:36>",
    "glpat-<u:20>",
    "sk-<a:32-48>",
    "sk_live_<a:24>",
    "xoxb-<d:11>-<d:12>-<a:24>",
)
# Credentials identifiable only from context, followed by the templates that provide that context.
GENERIC_SECRET_TEMPLATES = tuple(
    "<a:10-48> <b:22-42>== <b:40> <h:16-64> <H:16-64> <p:9-20> <u:20-44> <U:12-32> <w><d:2-4>".split()
)
ASSIGNMENT_TEMPLATES = (
    "{name} = {}",
    '{name} = "{}"',
    "{name}={}",
    "{name}: {}",
    "{name}: '{}'",
    '"{name}": "{}",',
    "export {name}={}",
    "--{name} {}",
    "the {name} is {}",
    "Authorization: Bearer {}",
    "postgres://<w>:{}@<w>.example.com/<w>",
)
SECRET_NAMES = (
    "access_key access_token api_key apikey auth auth_token client_secret credentials db_pass passphrase passwd "
    "password private_key pwd secret secret_key token"
).split()
NON_SECRET_NAMES = "author city count date file host id label name path port size title type url user version".split()
HARD_NEGATIVE_TEMPLATES = (
    "<d:1-19>",
    "<d:13-19>",
    "<d:1-3>.<d:1-3>.<d:1-3>.<d:1-3>",
    "<d:1-2>.<d:1-2>",
    "<d:4>-<d:2>-<d:2>",
    "<d:3>-<d:2>-<d:4>",
    "<d:4>-<d:2>-<d:2>T<d:2>:<d:2>:<d:2>Z",
    "+<d:1-2> (<d:3>) <d:3>-<d:4>",
    "<h:8>-<h:4>-<h:4>-<h:4>-<h:12>",
    "<h:6-8>",
    "<U:2-5>-<d:1-4>",
    "<w>",
    "<w><d:1-4>",
    "<w>_<w>.<w>",
    "<w>.<d:2>@<w><d:1>.example.com",
    "https://<w>.example.org/<w>/<d:2-6>?<w>=<d:1-3>",
)

_CONTEXT_WORDS = 8


def generate_tagged_examples(
    texts: Sequence[str], count: int, seed: int
) -> list[tuple[str, list[tuple[int, int]]]]:
    """Generate `count` examples from passages of `texts`, each paired with the spans of any inserted secrets."""
    rng = random.Random(seed)
    tokenized_texts = [
        words for words in (re.findall(r"\S+\s*", text) for text in texts) if words
    ]
    tokenized_texts = tokenized_texts or [[f"{name} " for name in NON_SECRET_NAMES]]

    def fill_placeholder(match: re.Match) -> str:
        alphabet, min_length, max_length = match.groups()
        if alphabet == "w":
            return "".join(
                filter(str.isalpha, rng.choice(rng.choice(tokenized_texts))[:20])
            ) or rng.choice(NON_SECRET_NAMES)
        return "".join(
            rng.choices(
                _ALPHABETS[alphabet],
                k=rng.randint(int(min_length), int(max_length or min_length)),
            )
        )

    def generate_string(templates: Sequence[str]) -> str:
        return _PLACEHOLDER_PATTERN.sub(fill_placeholder, rng.choice(templates))

    def generate_context(templates: Sequence[str], names: Sequence[str]) -> list[str]:
        name = rng.choice((str.lower, str.lower, str.upper, str.title))(
            rng.choice(names)
        )
        return generate_string(templates).replace("{name}", name).split("{}")

    def sample_passage() -> str:
        words = rng.choice(tokenized_texts)
        start = rng.randrange(len(words))
        return "".join(words[start : start + rng.randint(0, _CONTEXT_WORDS)]).strip()

    no_context = ["", ""]
    generators = (
        lambda: (no_context, generate_string(PREFIXED_SECRET_TEMPLATES), True),
        lambda: (
            generate_context(ASSIGNMENT_TEMPLATES, SECRET_NAMES),
            generate_string(GENERIC_SECRET_TEMPLATES + PREFIXED_SECRET_TEMPLATES),
            True,
        ),
        lambda: (
            generate_context(ASSIGNMENT_TEMPLATES, SECRET_NAMES),
            generate_string(GENERIC_SECRET_TEMPLATES),
            True,
        ),
        lambda: (no_context, generate_string(HARD_NEGATIVE_TEMPLATES), False),
        lambda: (no_context, generate_string(HARD_NEGATIVE_TEMPLATES), False),
        lambda: (
            generate_context(
                [template for template in ASSIGNMENT_TEMPLATES if "{name}" in template],
                NON_SECRET_NAMES,
            ),
            generate_string(HARD_NEGATIVE_TEMPLATES),
            False,
        ),
        lambda: (
            generate_context(("{name} {}", "the {name} is {}"), SECRET_NAMES),
            generate_string(["<w>"]),
            False,
        ),
        lambda: (no_context, sample_passage(), False),
    )
    examples = []
    for _ in range(count):
        (prefix, suffix), value, is_secret = rng.choice(generators)()
        before = sample_passage() + rng.choice(" \n") + prefix
        after = suffix + rng.choice((" ", " ", "\n", ". ", ", ")) + sample_passage()
        examples.append(
            (
                before + value + after,
                [(len(before), len(before) + len(value))] * is_secret,
            )
        )
    return examples
