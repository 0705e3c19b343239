"""Generate labelled training lines by embedding synthetic PII entities among real words.

Intended for when no annotated data is available; all personal data here is fake. Unlabelled hard
negatives such as dates, versions and invalid card numbers are mixed in so that the model learns
not to flag them.
"""

import random
import re
from collections.abc import Sequence

from tracksieve.llm.pii_patterns import Span, extract_digits, luhn_sum

Example = tuple[str, list[Span]]

# Template syntax: # is a digit, <o> a number up to 255, <x> a number above 255, <h> a hexadecimal
# string, <w> a word, <W> a capitalized word, and <a|b> either a or b.
_DOMAIN = "<com|org|net|de|fr|io>"
_STREET = "<Street|Avenue|Road|Lane|Drive|Boulevard|Rd|Ave|Blvd>"
_ENTITY_TEMPLATES = {
    "email": (
        f"<w>@<w>.{_DOMAIN}",
        f"<w><.|_|+><w><|##>@<w><|#>.<w>.{_DOMAIN}",
        f"<w> [at] <w> [dot] {_DOMAIN}",
        f"<w>.<w>(at)<w>(dot){_DOMAIN}",
        f"<w> <at|AT> <w> <dot|DOT> {_DOMAIN}",
        f"<w> @ <w>.{_DOMAIN}",
    ),
    "ip": ("<o>.<o>.<o>.<o>",),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+<#|##> <##|###> <###|####> ####",
        "+## # ## ## ## ##",
        "+##########<#|##>",
    ),
    "person": ("<W>", "<W> <W>", "<W> <W>"),
    "address": (f"<#|##|###|####> <W> {_STREET}", f"<#|##|###|####> <W> <W> {_STREET}"),
    "national_id": ("###-##-####",),
}
_HARD_NEGATIVE_TEMPLATES = (
    "<#|##|###|####|#####|########>",
    "<#|##|###|####> <W>",
    "<#|##|###|####> <W> <W>",
    "<##|###> <##|###> <##|###>",
    *_ENTITY_TEMPLATES["card"][:2],
    "####-##-##",
    "##<.|/>##<.|/>####",
    "##:##",
    "<version|Version|v|release> #<|.#|.##.#><|.>",
    "<$|€>##<|.##|,###>",
    "##%",
    "(<####|##>)",
    "<o>.<x>.<o>.<o>",
    "<x>.<o>.<o>.<o>",
    '<w> = "<h>"',
    "<h>",
    "<w>#",
    "@<w>",
    "<w>@@@ <w>@@@",
    "<w> dot <w>",
    "name <is|of> <w>",
    "<Dr|Dear|Prof> <w>",
    "Dear <Sir|Madam|Customer|Reader|Team>",
)
_NAME_PREFIX = "<Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Mrs|Ms|Dr|Dear|my name is|name:> "
_COMMON_WORDS = "the of and to in is at on for with call write from number about please we it".split()


class _TemplateRenderer:
    """Renders templates with random values, using a fixed seed for reproducibility."""

    def __init__(self, words: Sequence[str]) -> None:
        self.rng = random.Random(0)
        self._words = words

    def word(self) -> str:
        is_from_corpus = self._words and self.rng.random() < 0.8
        return self.rng.choice(self._words if is_from_corpus else _COMMON_WORDS)

    def _field(self, match: re.Match) -> str:
        generators = {
            "o": lambda: self.rng.randrange(256),
            "x": lambda: self.rng.randrange(256, 1000),
            "h": lambda: self.rng.randbytes(self.rng.choice([4, 16, 20])).hex(),
            "w": lambda: self.word().lower(),
            "W": lambda: self.word().capitalize(),
        }
        field = match[1]
        return (
            str(generators[field]())
            if field in generators
            else self.rng.choice(field.split("|"))
        )

    def fill(self, template: str, passes_luhn: bool | None = None) -> str:
        while True:
            text = re.sub("<(.*?)>", self._field, template)
            text = re.sub("#", lambda _: str(self.rng.randrange(10)), text)
            if passes_luhn in (None, luhn_sum(extract_digits(text)) % 10 == 0):
                return text

    def prose(self) -> str:
        num_words = self.rng.choice([0, 1, 2, 3, 5, 8])
        return "".join(
            self.fill(self.word() + "< | | | | | | |, |. >") for _ in range(num_words)
        )


def generate_synthetic_examples(words: Sequence[str], count: int) -> list[Example]:
    """Generate lines with one to three entities or hard negatives embedded among ``words``."""
    renderer, examples = _TemplateRenderer(words), []
    for _ in range(count):
        line, spans = renderer.prose(), []
        for _ in range(renderer.rng.randint(1, 3)):
            if renderer.rng.random() < 0.4:
                template = renderer.rng.choice(_HARD_NEGATIVE_TEMPLATES)
                line += renderer.fill(
                    template, False if template in _ENTITY_TEMPLATES["card"] else None
                )
            else:
                kind = renderer.rng.choice(list(_ENTITY_TEMPLATES))
                line += renderer.fill(_NAME_PREFIX) if kind == "person" else ""
                entity = renderer.fill(
                    renderer.rng.choice(_ENTITY_TEMPLATES[kind]), kind == "card" or None
                )
                spans.append(Span(kind, len(line), len(line) + len(entity)))
                line += entity
            line += renderer.fill("< | | | |, |. |! | - >") + renderer.prose()
        examples.append((line, spans))
    return examples
