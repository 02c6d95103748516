"""Personal data: exact patterns, and a semi-Markov random field for other ways to write it.

Patterns decide the strict forms of e-mail addresses, IP addresses, card and phone numbers.
Around digits and at-signs that they leave, a semi-Markov conditional random field scores whole
candidate segments of up to ``LONGEST`` words (their shape, digit count, checksum and the word
before) and a dynamic program chooses boundaries and types together.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from functools import lru_cache

from pyspark.sql import DataFrame

from tidepool.llm.spans import find_spans

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A run of digits is entered at its start only, which finds the same matches in linear time.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right: at each at-sign, the name before and the host behind it."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > free and text[begin - 1] in LOCAL:
            begin -= 1
        host = DOMAIN.match(text, at + 1) if begin < at else None
        if host:
            found.append((begin, host.end()))
            free = host.end()
        at = text.find("@", max(free, at + 1))
    return found


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    found = [("email", *span) for span in emails(text)]
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        for kind, pattern, low, high in (("card", CARD, 14, 19), ("phone", PHONE, 10, 15)):
            for m in pattern.finditer(text):
                digits = "".join(DIGIT.findall(m[0])) if m.end() - m.start() < 400 or kind == "phone" else ""
                if low <= len(digits) <= high and (kind == "phone" or luhn(digits)):
                    found.append((kind, *m.span()))
    return found


# --- the random field ---------------------------------------------------------------------

WORD = re.compile(r"\S+")
LONGEST = 6
# Words read on either side of a digit or an at-sign.
AROUND = 4
TYPES = ("none", *KINDS)
TRIGGER = re.compile(r"[0-9@]|\((?:at|dot)\)|\[(?:at|dot)\]")


AT_SIGN = re.compile(r"@|[(\[]at[)\]]")
CUES = {"call", "phone", "tel", "fax", "mobile", "mail", "email", "contact", "ip", "server", "host", "address", "card", "visa", "pay", "payment"}


def possible_kinds(text: str, digits: str) -> list[str]:
    """Types that a segment can have at all."""
    if re.search(r"[^\W\d_]", text):
        return ["email"] if AT_SIGN.search(text) and re.search(r"\.|[(\[]dot[)\]]", text) else []
    numbers = re.findall("[0-9]+", text)
    return ([kind for kind, fits in (("ip", len(numbers) == 4 and all(len(x) <= 3 and int(x) <= 255 for x in numbers)),
                                     ("card", 14 <= len(digits) <= 19 and luhn(digits)),
                                     ("phone", 7 <= len(digits) <= 15 and len(numbers) > 1)) if fits])


def segment_features(words: list[str], begin: int, end: int) -> list[str]:
    """Features of the segment ``words[begin:end]`` as a whole."""
    text = " ".join(words[begin:end])
    digits = "".join(DIGIT.findall(text))
    shape = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]+", lambda m: f"{min(len(m[0]), 9)}", text))[:24]
    before = words[begin - 1].strip(":.,").lower() if begin else ""
    return [f"shape {shape}", f"digits {min(len(digits), 20)}", f"cue {before if before in CUES else None}", f"words {end - begin}",
            f"marks {''.join(sorted(set(re.findall(r'[^A-Za-z0-9 ]', text))))[:6]}",
            f"luhn {14 <= len(digits) <= 19 and luhn(digits)}", f"letters {bool(re.search('[A-Za-z]', text))}"]


class SegmentField:
    """Semi-Markov conditional random field; segments of type "none" are single words."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights = defaultdict(float, weights or {})

    def segments(self, words: list[str]) -> dict[tuple[int, int], list[tuple[str, list[str], float]]]:
        found = {}
        for begin in range(len(words)):
            for end in range(begin + 1, min(len(words), begin + LONGEST) + 1):
                text = " ".join(words[begin:end])
                kinds = possible_kinds(text, "".join(DIGIT.findall(text)))
                if end == begin + 1:
                    kinds = ["none", *kinds]
                if not kinds:
                    continue
                features = segment_features(words, begin, end)
                found[begin, end] = [(kind, features, sum(self.weights.get((kind, f), 0.0) for f in features)) for kind in kinds]
        return found

    def learn(self, words: list[str], truth: list[tuple[int, int, str]], rate: float) -> None:
        """One gradient step on the log-likelihood: true features minus expected ones."""
        scored, n = self.segments(words), len(words)
        ahead, behind = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
        add = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b))) if min(a, b) > -math.inf else max(a, b)
        for (begin, end), options in sorted(scored.items(), key=lambda x: x[0][1]):
            for _, _, score in options:
                ahead[end] = add(ahead[end], ahead[begin] + score)
        for (begin, end), options in sorted(scored.items(), key=lambda x: -x[0][0]):
            for _, _, score in options:
                behind[begin] = add(behind[begin], behind[end] + score)
        for (begin, end), options in scored.items():
            for kind, features, score in options:
                step = ((begin, end, kind) in truth) - math.exp(ahead[begin] + score + behind[end] - ahead[n])
                if abs(step) > 1e-4:
                    for feature in features:
                        self.weights[kind, feature] += rate * step

    def best(self, words: list[str]) -> list[tuple[int, int, str]]:
        """The most likely segmentation, by dynamic programming over segment ends."""
        n = len(words)
        top = [(0.0, 0, "none")] + [(-math.inf, 0, "none")] * n
        for (begin, end), options in sorted(self.segments(words).items(), key=lambda x: x[0][1]):
            kind, _, score = max(options, key=lambda x: x[2])
            top[end] = max(top[end], (top[begin][0] + score, begin, kind))
        found, end = [], n
        while end:
            _, begin, kind = top[end]
            if kind != "none":
                found.append((begin, end, kind))
            end = begin
        return found[::-1]


def training_examples(count: int, seed: int = 7) -> list[tuple[list[str], list[tuple[int, int, str]]]]:
    """Made-up sentences with contact data in loose forms, and numbers that are none."""
    rng = random.Random(seed)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    name = lambda: "".join(rng.choice("abcdefghiklmnoprstuvw") for _ in range(rng.randint(2, 9)))

    def card() -> str:
        body = digits(15)
        return next(body + d for d in "0123456789" if luhn(body + d))

    def grouped(text: str, mark: str) -> str:
        return mark.join(text[i:i + 4] for i in range(0, len(text), 4))

    forms = {
        "email": [lambda: f"{name()} (at) {name()} (dot) com", lambda: f"{name()}(at){name()}.com", lambda: f"{name()} [at] {name()} [dot] org",
                  lambda: f"{name()} @ {name()}.com"],
        "ip": [lambda: " . ".join(str(rng.randint(1, 255)) for _ in range(4)), lambda: "[.]".join(str(rng.randint(1, 255)) for _ in range(4))],
        "card": [lambda: grouped(card(), "."), lambda: grouped(card(), "/"), lambda: grouped(card(), "_")],
        "phone": [lambda: f"({digits(3)}) {digits(3)}-{digits(4)}", lambda: f"{digits(3)}-{digits(3)}-{digits(4)}",
                  lambda: f"{digits(3)}.{digits(3)}.{digits(4)}"],
        "none": [lambda: digits(rng.randint(1, 18)), lambda: f"{digits(4)}-{digits(2)}-{digits(2)}", lambda: f"{digits(2)}:{digits(2)}",
                 lambda: f"{digits(2)}.{digits(2)}", lambda: f"v{digits(1)}.{digits(1)}.{digits(1)}", lambda: f"{name()}{digits(3)}",
                 lambda: f"{digits(1)},{digits(3)}", lambda: f"({digits(4)})", lambda: f"{digits(3)} | {digits(3)} | {digits(4)}",
                 lambda: f"@{name()}", lambda: f"{digits(4)} {digits(4)}", lambda: f"{digits(4)} {digits(4)} {digits(4)} {digits(4)}",
                 lambda: "".join(rng.choice("0123456789abcdef") for _ in range(20)), lambda: f"{name()}@{name()}", lambda: f"{digits(3)}-{digits(4)}"]}
    examples = []
    for _ in range(count):
        words = [name() for _ in range(rng.randint(1, AROUND))]
        kind = rng.choice([*TYPES, "none", "none"])
        if kind != "none" and rng.random() < 0.3:
            words.append(rng.choice(sorted(CUES)))
        entity = rng.choice(forms[kind])().split()
        begin = len(words)
        words += entity + [name() for _ in range(rng.randint(0, AROUND))]
        truth = [(i, i + 1, "none") for i in range(len(words)) if kind == "none" or not begin <= i < begin + len(entity)]
        if kind != "none":
            truth.append((begin, begin + len(entity), kind))
        examples.append((words, truth))
    return examples


@lru_cache(1)
def trained_field(count: int = 1500, passes: int = 3) -> dict[tuple[str, str], float]:
    """Weights of the field, learned from :func:`training_examples`."""
    field = SegmentField()
    for turn in range(passes):
        for words, truth in training_examples(count):
            field.learn(words, truth, 0.3 / (turn + 1))
    return {key: weight for key, weight in field.weights.items() if abs(weight) > 0.01}


def loose_spans(text: str, taken: list[tuple[str, int, int]], field: SegmentField) -> list[tuple[str, int, int]]:
    """Segments that the field finds among the words around digits and at-signs left by the patterns."""
    found, done, taken = [], 0, sorted((start, end) for _, start, end in taken)
    position = 0
    for trigger in TRIGGER.finditer(text):
        at = trigger.start()
        while position < len(taken) and taken[position][1] <= at:
            position += 1
        if at < done or position < len(taken) and taken[position][0] <= at:
            continue
        # The window ends at spans already found; very long words hold no personal data.
        low = max(done, taken[position - 1][1] if position else 0, at - 120)
        high = min(taken[position][0] if position < len(taken) else len(text), at + 160)
        before = [m.span() for m in WORD.finditer(text, low, high)]
        here = next((i for i, (_, end) in enumerate(before) if end > at), None)
        if here is None:
            continue
        words = before[max(0, here - AROUND):here + LONGEST + AROUND]
        best = field.best([text[a:b] for a, b in words])
        for begin, end, kind in best:
            start, stop = words[begin][0], words[end - 1][1]
            # Punctuation around a segment is not part of it.
            start += len(text[start:stop]) - len(text[start:stop].lstrip(" ,;:"))
            found.append((kind, start, start + len(text[start:stop].rstrip(" ,;:"))))
        done = max([words[end - 1][1] for _, end, _ in best] + [before[here][1]])
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind, start, end, certain``) of the personal data in each text.

    Places are code points, ends exclusive; spans are ordered by start, then kind. ``certain``
    spans match a strict pattern, others come from the random field and never overlap those.
    Null and empty texts have no spans; there is one row per input row; other columns are ignored.
    """
    weights = trained_field()

    def finder():
        field = SegmentField(weights)

        def search(text: str):
            strict = strict_spans(text)
            loose = loose_spans(text, strict, field)
            return sorted([(*s, True) for s in strict] + [(*s, False) for s in loose], key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
        return search

    return find_spans(docs, finder)
