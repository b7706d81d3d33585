"""Made-up texts with known secrets and known false alarms, for training the judge of findings.

No table says which findings are secrets, and rules that find them can't label them: what is learned from their
verdicts is the rules again. Here the answer is known because the text was made around it. Every value is random or
an ordinary word, none is a real credential.
"""

from __future__ import annotations

import random
import string

NAMES = "api_key API_KEY apiKey token auth_token DB_TOKEN access_token password db_password DB_PWD passwd passw passphrase secret client_secret access-key private_key credential".split()
OTHER_NAMES = "id commit checksum digest page item revision build order session_name image digest_of_file etag".split()
WORDS = "river stone garden window letter morning train bridge paper winter market harbour music story light cloud horse battery staple sword fish".split()
# A secret's value replaces {v}, its name {n}.
SECRET_PLACES = [
    '{n} = "{v}"', "{n} = '{v}'", "{n}: '{v}'", '"{n}": "{v}", "x": 1', "{n}={v}\nNEXT=1", "export {n}={v}\nrun", "http://a.b/c?{n}={v}&page=2", "{n}: {v}\nuser: me",
    'we set {n} = "{v}" there', "{n}={v} end", "a = 1; {n}: '{v}'",
]
BEARERS = ["Authorization: Bearer {v} end", "authorization: token {v}\n", 'header "Authorization: Basic {v}"']
QUOTED_PLACES = [p for p in SECRET_PLACES if any(q in p for q in ('"{v}"', "'{v}'"))]
# Names and places that speak of a credential, with no secret.
HARMLESS = [
    "{n}=None", "{n} = null,", "{n} = get_{w}()", "{n}: str = read({w})", "{n} = os.environ['{n}']", "{n} = ${{{w}}}", "{n} = config.{w}.{w}", "{n} = self.{w}",
    "{n}_type: bearer", "max_tokens=2048", "{n}_length = 16", "{n}_count: 3", '{n}_url = "https://{w}.org/{w}"', '{n}_file = "/etc/{w}/{w}.conf"', "the secret: nobody knew it",
    "a {n}: it {w}s and {w}s", '{n} = "your-{w}-here"', '{n} = "changeme"', '{n} = "example-{w}"', "{n} = <{w}>", "{n}: true\n",
]
PLAIN_VALUES = ["https://{w}.org/{w}/{w}", "/usr/{w}/{w}.conf", "2026-0{d}-1{d}", "2026-0{d}-1{d}T0{d}:00:00Z", "{w}/{w}/{w}-{d}.html"]
UNNAMED = ["{o} {v} end", "{o}: {v}\n", '{o} = "{v}"', "see /{w}/{v}/{w} there", "http://{w}.org/{w}?{o}={v}", "{w} {v} {w}", "({v})"]


def _string(rng: random.Random, kind: str) -> str:
    if kind == "hex":
        return "".join(rng.choices("0123456789abcdef", k=rng.choice([32, 40, 64])))
    if kind == "mixed":
        return "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randrange(18, 48))) + rng.choice(["", "", "="])
    if kind == "password":
        return rng.choice(WORDS).title() + rng.choice("-!_.#") + str(rng.randrange(10_000)) + rng.choice(["", "x", "Q"])
    if kind == "short":
        return "".join(rng.choices(string.ascii_lowercase + "-.7", k=rng.randrange(1, 6))) or "q"
    if kind == "word":
        return "".join(rng.choices(WORDS, k=rng.randrange(1, 5)))
    if kind == "phrase":
        return " ".join(rng.choices(WORDS, k=rng.randrange(2, 5)))
    if kind == "uuid":
        digits = "".join(rng.choices("0123456789abcdef", k=32))
        return "-".join((digits[:8], digits[8:12], digits[12:16], digits[16:20], digits[20:]))
    if kind == "number":
        return "".join(rng.choices(string.digits, k=rng.randrange(16, 24)))
    return "-".join([*rng.choices(WORDS, k=rng.randrange(2, 5)), str(rng.randrange(2000, 2030))])  # a slug


def examples(each: int = 60, seed: int = 1) -> list[tuple[str, str | None]]:
    """``each`` texts of every kind, with the secret's value; null where the text has none."""
    rng, made = random.Random(seed), []

    def fill(place: str, value: str = "") -> str:
        while "{w}" in place:
            place = place.replace("{w}", rng.choice(WORDS), 1)
        parts = {"n": rng.choice(NAMES), "o": rng.choice(OTHER_NAMES), "d": rng.randrange(1, 9), "v": value}
        text = place.format(**parts)
        return " ".join(rng.choices(WORDS, k=rng.randrange(6))) + rng.choice([" ", "\n", ". "]) + text

    for _ in range(each):
        for kind in ("hex", "mixed", "password"):
            for place in (*SECRET_PLACES, *BEARERS):
                value = _string(rng, kind)
                made.append((fill(place, value), value))
        for kind in ("short", "phrase"):
            for place in QUOTED_PLACES:
                value = _string(rng, kind)
                made.append((fill(place, value), value))
        for place in (*QUOTED_PLACES, "\n{n}={v}\nNEXT=1", "\n{n}: {v}\nuser: me"):
            value = _string(rng, "word")
            made.append((fill(place, value), value))
        made += [(fill(place), None) for place in HARMLESS]
        for value in PLAIN_VALUES:
            made.append((fill(rng.choice(QUOTED_PLACES), fill(value).split()[-1]), None))
        for kind in ("hex", "uuid", "number", "slug"):
            made += [(fill(place, _string(rng, kind)), None) for place in UNNAMED]
    return made
