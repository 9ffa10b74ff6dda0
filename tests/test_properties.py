import random

import pytest

from valora.operators import properties
from valora.plans import registry


def plain_properties(rows):
    """Union-find over all pairs of adverts."""
    def fold(text):
        return (text or "").strip().lower().replace("á", "a")

    def same(x, y):
        return not x or not y or x == y

    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (_, id_a, rua_a, bairro_a, cidade_a, area_a, price_a) in enumerate(rows):
        for j, (_, id_b, rua_b, bairro_b, cidade_b, area_b, price_b) in enumerate(rows[:i]):
            if not fold(rua_a) or not fold(rua_b):
                continue
            close = (fold(rua_a) == fold(rua_b) and area_a == area_b and (area_a or 0) > 0 and (price_a or 0) > 0 and (price_b or 0) > 0
                     and 20 * abs(price_a - price_b) <= max(price_a, price_b) and same(fold(bairro_a), fold(bairro_b))
                     and same(fold(cidade_a), fold(cidade_b)))
            if id_a == id_b or close:
                parent[root(i)] = root(j)
    found = {}
    for i in range(len(rows)):
        found.setdefault(root(i), []).append(rows[i])
    out = set()
    for group in found.values():
        prices = [r[6] for r in group if (r[6] or 0) > 0]
        facts = (min(f"{r[0]}/{r[1]}" for r in group), len(group), len({r[0] for r in group}), min(prices, default=None), max(prices, default=None))
        out |= {(r[0], r[1], *facts) for r in group}
    return out


@pytest.mark.parametrize("seed", range(4))
def test_properties_equal_union_find_over_all_pairs(spark, seed):
    rng = random.Random(seed)
    rows = {}
    for k in range(350):
        key = rng.choice(["portal_a", "portal_b", "portal_c"]), f"{rng.randrange(10**6):06d}" if k % 9 else "shared"
        rows[key] = (*key, rng.choice(["Rua Á", " rua a\t", "rua b", "", None, "Rua C"]), rng.choice(["X", "x ", "y", "z", None, ""]),
                     rng.choice(["P", "q", None, "", "p"]), rng.choice([50.0, 50.0, 60.0, 0.0, None, float("nan")]),
                     rng.choice([None, 0.0, float("nan"), *(round(100 * 1.03 ** rng.uniform(0, 60), 2) for _ in range(12)), 95.0, 100.0]))
    rows = list(rows.values())
    register = spark.createDataFrame(rows, "source string, id string, rua string, bairro string, cidade string, tamanho double, preco double")
    assert {tuple(r) for r in properties.resolve(register).collect()} == plain_properties(rows)


def test_every_stored_advert_has_a_property(spark, odd):
    found = registry.resolve_properties(spark, odd)
    assert found.count() == registry.inputs.register(spark, odd).count()
    assert found.where("property_id > concat(source, '/', id)").count() == 0
