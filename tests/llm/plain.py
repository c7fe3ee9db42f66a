"""Plain single-process versions of the corpus operators, written from their definitions only."""

from __future__ import annotations

import hashlib
import heapq
import re
import zlib
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    card = re.compile(r"[0-9]([\x20-]?[0-9])+")
    phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

    def luhn(digits: str) -> bool:
        total = 0
        for i, d in enumerate(reversed(digits)):
            n = int(d) * (1 + i % 2)
            total += n // 10 + n % 10
        return total % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out = [("email", *m.span()) for m in email.finditer(text)]
    out += [("ip", *m.span()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in card.finditer(text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    out += [("phone", *m.span()) for m in phone.finditer(text) if 8 <= len(digits(m)) <= 15]
    return out


def exact_groups(docs: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, bool, str]]:
    groups, normal = defaultdict(list), {}
    for i, text in docs:
        normal[i] = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups[normal[i]].append(i)
    return {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for i, t in normal.items() for g in [groups[t]]}


def near_groups(docs: list[tuple[int, str | None]], n: int, percent: int) -> dict[int, tuple[int, int]]:
    """All pairs that share any n-gram are compared."""
    sets, where = {}, defaultdict(list)
    for i, text in docs:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = frozenset(zip(*(words[k:] for k in range(n)))) if len(words) >= n else frozenset([tuple(words)] if words else [])
        for s in sets[i]:
            where[s].append(i)
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, own in sets.items():
        for j, common in Counter(j for s in own for j in where[s] if j < i).items():
            if 100 * common >= percent * (len(own) + len(sets[j]) - common):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: (len(s), root(i)) for i, s in sets.items()}


def quality(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = list(zip(words, words[1:], words[2:]))
    count = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if count[w] > 1 for k in (i, i + 1, i + 2)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def pieces(text: str | None, tokenizer, end_id: int, most: int) -> list[tuple[int, int, int, int]]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
    cuts = [ids[i:i + most] for i in range(0, len(ids), most)]
    return [(k, k * most, len(c), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in c))) for k, c in enumerate(cuts)]


def first_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Sequences that the plain first-fit rule needs when the longest pieces go first."""
    room: list[int] = []
    for n in sorted(lengths, reverse=True):
        k = next((k for k, free in enumerate(room) if free >= n), None)
        if k is None:
            room.append(capacity - n)
        else:
            room[k] -= n
    return len(room)


def kept_words(docs: list[tuple[int, str | None]], least: int) -> dict[int, tuple[int, int, str]]:
    """Number of words, of removed words, and the kept text: all windows of all texts are listed."""
    words = {i: (text or "").encode().split() for i, text in docs}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - least + 1):
            first.setdefault(tuple(words[i][k:k + least]), i)
    out = {}
    for i, own in words.items():
        gone: set[int] = set()
        for k in range(len(own) - least + 1):
            if first[tuple(own[k:k + least])] < i:
                gone.update(range(k, k + least))
        out[i] = (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())
    return out


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(values: list) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str], fan: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over the nodes, and for each node its siblings (before, after) on every level."""
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            start = k - k % fan
            path.append(("".join(nodes[start:k]), "".join(nodes[k + 1:start + fan])))
        nodes, at = [sha("".join(nodes[i:i + fan])) for i in range(0, len(nodes), fan)], [k // fan for k in at]
    return nodes[0], paths


def repaired(turns: list[tuple[str, str]]) -> tuple[list[str | None], int, str, list[tuple[str, str]]]:
    """Faults, least cost, first audit in ASCII order and the repaired turns: every way to edit is tried, cheapest first."""
    faults: list[str | None] = []
    for k, (role, text) in enumerate(turns):
        signs = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not signs else "duplicate" if (role, text) in turns[:k] else "truncated" if signs[-1] not in ".!?" else None)
    due = {"": "user", "s": "user", "u": "assistant", "a": "user"}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, k, last, out = heapq.heappop(heap)
        if (k, last) in done:
            continue
        done.add((k, last))
        if k == len(turns) and last in ("", "a"):
            return faults, cost, audit, list(out)
        role = due[last]
        heapq.heappush(heap, (cost + 2, audit + "I", k, role[0], (*out, (role, ""))))
        if k < len(turns):
            own, text = turns[k]
            heapq.heappush(heap, (cost + 3, audit + "D", k + 1, last, out))
            if faults[k] not in ("blank", "duplicate"):
                extra = faults[k] == "truncated"
                heapq.heappush(heap, (cost + 2 + extra, audit + "R", k + 1, role[0], (*out, (role, text))))
                if own[:1] == role[0] or (own[:1] == "s" and last == ""):
                    heapq.heappush(heap, (cost + extra, audit + "K", k + 1, own[0], (*out, (own, text))))
