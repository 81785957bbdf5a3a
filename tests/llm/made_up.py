"""Text made up for the tests."""

import random

SYLLABLES = "th an er on re he in ed nd ha at en es of or nt ea ti to io le is ou ar as de rt ve".split()


def made_up_text(seed: int, words: int) -> str:
    """Sentences of invented words, the same for the same seed."""
    rng = random.Random(seed)
    out = []
    while len(out) < words:
        sentence = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(4, 12))]
        out += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return " ".join(out[:words])
