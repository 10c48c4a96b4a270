"""A small corpus with odd rows, made up for the tests."""

import random

SYLLABLES = "ka lo mi re tu sa vo ne pi du ra be".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


def made_up_documents() -> list[tuple]:
    """Rows of ``doc_id, text``: copies, near copies, shared lines, null and
    repeated ids, null and empty texts, and one long text."""
    rng = random.Random(5)
    shared = sentence(rng, 12)
    base = [sentence(rng, 40) for _ in range(4)]
    rows = []
    for i in range(60):
        lines = [sentence(rng, rng.randint(1, 20)) for _ in range(rng.randint(1, 6))]
        if i % 3 == 0:
            lines.insert(rng.randint(0, len(lines)), rng.choice(["", "  ", "\t"]) + shared.upper() + " ")
        rows.append((i * 7 % 61, "\n".join(lines)))
    for i in range(12):
        words = base[i % 4].split(" ")
        words[rng.randrange(40)] = "changed"
        rows.append((100 + i, " ".join(words) if i > 3 else base[i]))
    rows += [(200, base[0]), (201, base[0]), (202, base[0].upper())]
    rows += [(300, None), (301, ""), (302, " \n\n"), (None, base[1]), (None, None), (303, "été été\nñandú  «x» 日本語 " * 3), (304, "...")]
    rows += [(305, sentence(rng, 9000)), (305, shared), (rows[0][0], rows[0][1]), (306, "aaaa" * 60), (307, "aaaa" * 40)]
    return rows
