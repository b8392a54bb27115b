"""Brute-force reference implementation of spelling variant grouping."""

from collections import Counter


def groups(words, min_length=5, min_count=3) -> list[dict]:
    counts = Counter(word for word in words if word and len(word) >= min_length)
    counts = {word: n for word, n in counts.items() if n >= min_count}
    neighbours = {
        word: [w for w in counts if is_one_edit_apart(word, w)] for word in counts
    }
    preferred_forms = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        preferred_forms[word] = (
            best if best and counts[best] >= 2 * counts[word] else None
        )

    def find_root(word):
        return find_root(preferred_forms[word]) if preferred_forms[word] else word

    return [
        dict(
            word=w,
            form=f,
            root=find_root(w),
            n=counts[w],
            n_near=len(neighbours[w]),
            form_n=counts.get(f),
        )
        for w, f in preferred_forms.items()
    ]


def is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted([left, right], key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )
