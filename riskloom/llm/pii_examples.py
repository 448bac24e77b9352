"""Synthetic PII training examples for unannotated corpora.

Synthetic PII values and hard negatives (non-PII values that resemble PII) are inserted into
snippets of real text. None of the generated data describes a real person.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence

from riskloom.llm.pii_patterns import Span

# Template syntax: # is any digit, ~ is a digit from 2 to 9, and {name} is a randomly filled
# placeholder (see _PLACEHOLDER_VALUES).
_PII_TEMPLATES = {
    "email": (
        "{word}.{word}@{word}.{zone}|{word}.##@{word}#.{word}.{zone}|{word}@{word}.{zone}"
        "|{word} at {word} dot {zone}|{word} [at] {word} [dot] {zone}"
        "|{word}(at){word}(dot){zone}|{word}.{word} at {word} dot {zone}|{word} @ {word}.{zone}"
    ),
    "ip": "{byte}.{byte}.{byte}.{byte}|2001:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}",
    "card": "################|#### #### #### ####|####-####-####-####|#### ###### #####",
    "phone": (
        "+1 (###) ###-####|(~##) ###-####|~##-###-####|~##.###.####|+## ## #### ####"
        "|0## #### ####|0#### ######|0# ## ## ## ##|1-~##-###-####"
    ),
    "national_id": "###-##-####",
    "account": "{country}## #### #### #### #### ##|{country}####################",
    "name": "{Word} {Word}|{Word}|{Word} {Word}|{Word} {initial}. {Word}|{Word} {Word}-{Word}",
    "address": (
        "~ {Word} {street}|~# {Word} {street}|~## {Word} {street}|~### {Word} {Word} {street}"
    ),
    "birth_date": "19##-0~-1#|0~/1#/19##|1#.0~.19##|{month} 1#, 19##|1# {month} 19##",
}
# Prefixes that can precede each PII kind. Names and birth dates count as PII only after a cue.
_CONTEXT_CUES = {
    "email": "||write to |e-mail: ",
    "ip": "||from |address ",
    "card": "|||card |card number: ",
    "phone": "||call |Tel. |phone: ",
    "national_id": "|SSN |SSN: |number is ",
    "account": "|IBAN |account ",
    "name": "Mr. |Mrs. |Ms. |Mr |Dr. |Dr |Prof. |Dear |Name: |my name is |signed by |Regards, ",
    "address": "|lives at |Address: ",
    "birth_date": "born on |born |date of birth: |DOB: |DOB ",
}
_HARD_NEGATIVE_TEMPLATES = (
    "#|##|###|####|#####|######|########|~#########|19##|20##|#.#|#.##|##.#%|$#,###.##|~,###,###"
    "|version #.#.|v#.#.##|Version #.#.#|BY-SA #.#.|ISBN 978-#-###-#####-#|1#:##|1#:##:##"
    "|pages ##-###|19##-20##|(20##)|[##]|##.####, -##.####|~## x ~##|# + ## = ##|## ## ## ##"
    "|### ### ### ###|# # # # #|19## 20##|#.### #.### #.###|#.##############|@{word}|{hex}"
    '|{hex}{hex}|key = "{hex}{hex}{hex}{hex}{hex}{hex}{hex}{hex}{hex}{hex}"|{word}##|the dot'
    "|{word}_{hex}{hex}{hex}{hex}{hex}|~# {Word} {Word}|~## {Word}|{Word} ~#|~# {word} {word}"
    "|https://{word}.{zone}/{word}/####|Copyright 20## {Word} {Word}.|Dear Sir|Dear Customer"
    f"|{_PII_TEMPLATES['birth_date']}|on 20##-0~-1#|on {{month}} 1#, 19##|on 1#.0~.20##|Date: 0~/1#/20##"
)
_PLACEHOLDER_VALUES = {
    "zone": "com org net de fr io edu",
    "country": "DE FR ES GB NL",
    "initial": "A B J K M R",
    "street": "Street Avenue Road Lane Drive Boulevard St Ave Rd",
    "month": (
        "January February March April May June July August September October November December"
    ),
}
_TRAILING_PUNCTUATION = (
    "",
    "",
    "",
    "",
    "",
    ".",
    ".",
    ",",
    ",",
    ";",
    "!",
    "?",
    ")",
    "!!",
    "**",
    "...",
)
_FILLER_WORDS = (
    "the people of this town have written about many other things since then".split()
)


def generate_synthetic_examples(
    snippets: Sequence[str], n_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield annotated texts with one or two inserted values, each with a 50% chance of being PII."""
    rng = random.Random(seed)
    contexts = [re.findall(r"(?<!\S)[^\s\d@]+(?!\S)", snippet) for snippet in snippets]
    contexts = [words for words in contexts if len(words) >= len(_FILLER_WORDS)] + [
        _FILLER_WORDS
    ]
    vocabulary = sorted(
        {word.lower() for words in contexts for word in words if word.isalpha()}
    )

    def fill_placeholder(placeholder: re.Match) -> str:
        match placeholder[1] or placeholder[0]:
            case "#":
                return str(rng.randrange(10))
            case "~":
                return str(rng.randrange(2, 10))
            case "byte":
                return str(rng.randrange(256))
            case "hex":
                return f"{rng.randrange(1 << 16):04x}"
            case "word":
                return rng.choice(vocabulary)
            case "Word":
                return rng.choice(vocabulary).capitalize()
            case name:
                return rng.choice(_PLACEHOLDER_VALUES[name].split())

    def render_random_template(templates: str) -> str:
        return re.sub(
            r"[#~]|\{(\w+)\}", fill_placeholder, rng.choice(templates.split("|"))
        )

    def sample_context() -> str:
        words = rng.choice(contexts)
        start = rng.randrange(len(words))
        return "".join(f"{word} " for word in words[start : start + rng.randrange(7)])

    for _ in range(n_examples):
        text, spans = sample_context(), []
        for _ in range(rng.choice((1, 1, 2))):
            if rng.random() < 0.5:
                kind = rng.choice(list(_PII_TEMPLATES))
                text += render_random_template(_CONTEXT_CUES[kind])
                value = render_random_template(_PII_TEMPLATES[kind])
                spans.append(Span(kind, len(text), len(text) + len(value)))
            else:
                value = render_random_template(_HARD_NEGATIVE_TEMPLATES)
            text += f"{value}{rng.choice(_TRAILING_PUNCTUATION)} {sample_context()}"
        yield text, spans
