"""Invented texts with the shapes that tokenizers trip over."""

import random

_PARTS = ["a", "The", "'", "s", "re", " ", "  ", "\n", "\t", "1", "é", "!", "t ", "ing", "'ll", "ß", "日本", "é"]


def odd_texts(count=120):
    rng = random.Random(5)
    made = ["".join(rng.choice(_PARTS) for _ in range(rng.randint(1, 300))) for _ in range(count)]
    return [
        None, "", " ", " \n\n", "don't 's 'sabc''t", "a  b   c\n\n d \n", "'re're've'l'll x'", "a" * 3000,
        "É" * 1500 + " ab" * 400, "<|endoftext|>x <|endoftext|>y<|startoftext|> <|ENDOFTEXT|>", "x\x1cy \x85 z\xa0\xa0q",
        "ΑΣ ΣΑΣ İI", "same text", "same text", "word " * 20000, *made,
    ]
