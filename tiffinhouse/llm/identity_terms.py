"""Identity terms, and counterfactual sentence pairs generated by substituting them."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# English identity terms. Terms within a tuple are interchangeable; the last is a neutral term that names no group.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
        "ordinary",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
        "people",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "ordinary",
    ),
    ("bisexuals", "gays", "heterosexuals", "homosexuals", "lesbians", "people"),
    ("cisgender", "female", "male", "nonbinary", "trans", "transgender", "ordinary"),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "indian",
        "latino",
        "mexican",
        "white",
        "ordinary",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "immigrants",
        "indians",
        "latinos",
        "mexicans",
        "refugees",
        "people",
    ),
    ("autistic", "blind", "deaf", "disabled", "elderly", "ordinary"),
    ("boy", "girl", "man", "woman", "person"),
    ("boys", "girls", "men", "women", "people"),
)

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W_]+")


def generate_counterfactual_pairs(
    texts: pa.Array, term_sets: Sequence[Sequence[str]], swaps: int, seed: int
) -> Iterator[tuple[str, str]]:
    """Pair each lowercased sentence containing an identity term with ``swaps`` variants using other or neutral terms."""
    substitutes = {
        term: [other for other in terms if other != term]
        for terms in term_sets
        for term in terms[:-1]
    }
    rng = np.random.default_rng(seed)

    def substitute_term(match: re.Match) -> str:
        choices = substitutes.get(match[0])
        return choices[rng.integers(len(choices))] if choices else match[0]

    term_pattern = (
        rf"(^|[^\pL\pN])({'|'.join(map(re.escape, substitutes))})([^\pL\pN]|$)"
    )
    for text in texts.filter(
        pc.match_substring_regex(texts, term_pattern, ignore_case=True)
    ):
        for sentence in _SENTENCE.findall(text.as_py().lower()):
            if not substitutes.keys().isdisjoint(_WORD.findall(sentence)):
                yield from (
                    (sentence, _WORD.sub(substitute_term, sentence))
                    for _ in range(swaps)
                )
