"""Small made-up texts for the corpus tests."""

import random

VOWELS, CONSONANTS = "aeiou", "bcdfglmnprst"


def prose(seed, n_words, vocabulary=4000):
    """Invented prose: the same seed gives the same words."""
    rng = random.Random(seed)
    words = []
    for _ in range(n_words):
        pick = random.Random(rng.randrange(vocabulary))
        words.append("".join(pick.choice(CONSONANTS) + pick.choice(VOWELS) for _ in range(pick.randint(1, 4))))
    return " ".join(words)


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}
