"""Made-up secrets, placed in texts to learn from: real ones are too few and of too few forms."""

from __future__ import annotations

import re
import string
import zlib
from random import Random

_SPACE = re.compile(r"\s")
_LETTERS = re.compile(r"[a-z]{4,9}")
_ALNUM = string.ascii_letters + string.digits

#: What stands around a secret. The braces hold its place.
SECRET_FRAMES = ("password={}", "pwd: {}", "pwd={}", "token: '{}'", "Authorization: Bearer {}", "https://me:{}@example.org/", "key {}",
                 "the secret is {}", '"auth_key": "{}"', "pass: {}", "ftp://admin:{}@10.0.0.7", "credentials: ana / {}")
#: The same for values that are no secrets.
HARMLESS_FRAMES = ("user: {}", "id={}", "see https://example.org/{}", "file: {}", "size={}", "version {}", "note: {}", "class=\"{}\"",
                   "the key to {}", "at {}", "call {}", "a token of {}", "page {}", "{}", "the secret of {}", "{}")


def _secret(draw: Random, words: list[str]) -> tuple[str, bool]:
    """A secret, and whether it looks like one without anything around it."""
    some = lambda signs, least, most: "".join(draw.choices(signs, k=draw.randint(least, most)))
    kind = draw.randrange(7)
    if kind == 0:
        return some(_ALNUM, 8, 15), False
    if kind == 1:
        return some(_ALNUM, 20, 44), True
    if kind == 2:
        return some(_ALNUM + "+/", 24, 88), True
    if kind == 3:
        return some("0123456789abcdef", 16, 64), False
    if kind == 4:
        return some(string.ascii_lowercase, 2, 4) + draw.choice("_-") + some(_ALNUM, 20, 40), True
    if kind == 5:
        return ".".join(some(_ALNUM + "_-", 20, 50) for _ in range(3)), True
    return "".join(w.capitalize() for w in draw.choices(words, k=draw.randint(2, 4))), False


def _harmless(draw: Random, words: list[str]) -> str:
    number = lambda least, most: "".join(draw.choices(string.digits, k=draw.randint(least, most)))
    return draw.choice([
        lambda: number(1, 14), lambda: f"20{number(2, 2)}-0{draw.randint(1, 9)}-{draw.randint(10, 28)}T{number(2, 2)}:{number(2, 2)}",
        lambda: f"{number(3, 3)}-{number(3, 3)}-{number(4, 4)}", lambda: "-".join(draw.choices(words, k=3)) + number(0, 3),
        lambda: "_".join(draw.choices(words, k=2)) + number(1, 4), lambda: draw.choice(words), lambda: " ".join(draw.choices(words, k=2)),
        lambda: "/".join(draw.choices(words, k=3)) + "/" + number(4, 8), lambda: ".".join([number(1, 2)] * 3),
        lambda: draw.choice(words) + number(2, 6)])()


def with_examples(text: str, secret_frames: tuple[str, ...] = SECRET_FRAMES,
                  harmless_frames: tuple[str, ...] = HARMLESS_FRAMES) -> tuple[str, list[tuple[int, int]]]:
    """``text`` with two secrets and two harmless values put between its words, and the spans of the secrets.

    The same text always gets the same ones. A text without white space has no place for them and stays as it is.
    """
    draw = Random(zlib.crc32(text.encode("utf-8", "surrogatepass")))
    places = [m.start() for m in _SPACE.finditer(text, 0)]
    if not places:
        return text, []
    words = _LETTERS.findall(text)[:1000] or ["river", "stone", "cloud"]
    parts, spans, done, length = [], [], 0, 0
    for i, place in enumerate(sorted(draw.choices(places, k=4))):
        parts.append(text[done:place] + " ")
        length, done = length + place - done + 1, place
        if (i + places[0]) % 2:
            secret, alone = _secret(draw, words)
            before, after = ("{}" if alone and draw.random() < 0.3 else draw.choice(secret_frames)).split("{}")
            spans.append((length + len(before), length + len(before) + len(secret)))
            parts.append(before + secret + after)
        else:
            parts.append(draw.choice(harmless_frames).format(_harmless(draw, words)))
        length += len(parts[-1])
    return "".join(parts) + text[done:], spans
