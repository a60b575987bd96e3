"""Synthetic filler text, so that models learn from layout and cue words rather than topic."""

from random import Random

_SYLLABLES = """
    al an ar ba ber co da del en er fa ga hel in is ka lan li lo ma mer na ni on or pa qué ra ré ri
    sa sel sö ta ten ti un va ver zo
""".split()
_SHORT_WORDS = """
    a and are as at be by das de der die el en et for from in is it la le no of on que that the this
    to un und was with y
""".split()


def word(rng: Random) -> str:
    """Generate a lowercase pseudoword."""
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))


def words(rng: Random, count: int) -> list[str]:
    """Generate pseudowords mixed with stop words from four languages."""
    return [
        rng.choice(_SHORT_WORDS) if rng.random() < 0.4 else word(rng)
        for _ in range(count)
    ]


def generate_phrase(rng: Random, min_words: int, max_words: int) -> str:
    """Generate a phrase of ``min_words`` to ``max_words`` words, capitalizing the first."""
    return " ".join(words(rng, rng.randint(min_words, max_words))).capitalize()


def generate_sentences(rng: Random, max_sentences: int) -> str:
    """Generate between one and ``max_sentences`` sentences."""
    return " ".join(
        f"{generate_phrase(rng, 1, 22)}." for _ in range(rng.randint(1, max_sentences))
    )
