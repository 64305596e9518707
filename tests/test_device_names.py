"""Repaired device names equal a plain comparison of all names."""

import random
from collections import Counter

from outlay.plans.device_names import repaired_device_names


def one_slip(a, b):
    """Whether one edit or swap of neighbours leads from ``a`` to ``b``."""
    letters = set(a + b)
    edits = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    edits |= {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters} | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return b in edits - {a}


def alike(one, other):
    a, b = one.lower().split(), other.lower().split()
    apart = [(x, y) for x, y in zip(a, b) if x != y]
    if len(a) != len(b) or len(apart) > 1:
        return False
    return not apart or max(map(len, apart[0])) >= 5 and not any(c.isdigit() for c in "".join(apart[0])) and one_slip(*apart[0])


def plain_repair(names):
    counts = Counter(name for name in names if name is not None)
    left, found = set(counts), {}
    while left:
        device, new = set(), {left.pop()}
        while new:
            device |= new
            new = {name for name in left if any(alike(name, other) for other in new)}
            left -= new
        usual = min(device, key=lambda name: (-counts[name], name))
        found |= {name: (counts[name], usual) for name in device}
    return found


def test_names_alike_share_a_name(spark):
    # Made-up device names with slips.
    draw = random.Random(8)
    base = ["Evia DR-T", "Evera MRI XT", "Accolade 300", "Accolade 301", "Étude  pacer", "Micra VR", "Micro VR", "pace pace", "", " ", "Élan"]
    names = [None, "x" * 400, "x" * 399 + "y", "ACCOLADE 300", "Micra\tVR", "abcde", "abcd", "abce", "bacd"]
    for _ in range(250):
        name = draw.choice(base)
        i = draw.randrange(len(name) + 1)
        names.append(draw.choice([name, name, name[:i] + name[i + 1 :], name[:i] + "e" + name[i:], name[:i] + name[i : i + 2][::-1] + name[i + 2 :]]))
    table = spark.createDataFrame([(i, name) for i, name in enumerate(names)], "proposal_id long, device_name string")
    rows = repaired_device_names(table).collect()
    assert {r.device_name: (r.proposals, r.standard_name) for r in rows} == plain_repair(names) and len(rows) == len(set(names)) - 1
