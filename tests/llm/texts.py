"""Small texts made up for the tests, with odd ones among them."""

import random


def made_texts(n: int = 60, seed: int = 7) -> list:
    """Random prose in several alphabets, then empty, null, blank, long and repetitive texts."""
    rng = random.Random(seed)
    syllables = ["an", "the", "or", "ion", "é", "str", "ß", "qu", "1", "42", "'s", "word", "日本"]
    gaps = [" ", " ", " ", " ", "\n", ", ", ". ", "  ", " \n ", "\t", " ", "　"]
    texts = ["".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(gaps)
                     for _ in range(rng.randint(1, 120))) for _ in range(n)]
    odd = [None, "", " ", "\n\n", "one", "two words", "three small words", "a" * 5000, "=-" * 700, " " * 300,
           "<|endoftext|>", "before <|endoftext|> after<|endoftext|>", "I'll don't we've", "\x1c x \x85y", "\x00",
           "same line\nsame line\n\nsame line", "tok " * 3000, "emoji 👩‍👩‍👧 and ́ marks"]
    return texts + odd + texts[:3]
