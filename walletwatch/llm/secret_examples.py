"""Labelled examples of secrets and of harmless values, for corpora that hold too few of either.

All names and values are made up; the values are drawn at random with a fixed seed.
"""

from __future__ import annotations

import random
import string

NAMES = ("password", "db_password", "PASSWD", "pwd", "token", "auth_token", "secret", "client_secret", "api_key", "apiKey", "API-KEY", "access_key", "credential")
ASSIGNED = ('{name} = "{value}"', "{name}='{value}'", "{name}: {value}\n", "{name}={value}\n", '"{name}": "{value}",', 'The {name} = "{value}" and so on')
QUOTED = ASSIGNED[:2]
WORDS = "time year people way day thing world life hand part child eye woman place work week case point company number group problem fact horse battery river stone green summer article title report update guide news index image final house water table".split()
COUNT = 40


def _secret_values(draw: random.Random) -> list[str]:
    word, other, third = draw.sample(WORDS, 3)
    mixed = string.ascii_letters + string.digits

    def text(letters: str, least: int, most: int) -> str:
        return "".join(draw.choices(letters, k=draw.randint(least, most)))

    return [
        text("0123456789abcdef", 20, 64),
        text("0123456789ABCDEF", 20, 64),
        text(mixed, 8, 12),
        text(mixed, 20, 40),
        text(mixed + "+/-_", 24, 64),
        f"{word}{draw.randint(1, 9999)}",
        word + other + third,
        f"{word} {other} {third}",
        f"{word.title()}{draw.choice('!@#$%&*')}{draw.randint(1, 2030)}",
        text(mixed + "!@#%&*?", 6, 16),
        text(string.ascii_lowercase, 6, 12),
        text(string.digits, 6, 12),
    ]


def _harmless_texts(draw: random.Random) -> list[str]:
    one, two, three, four = draw.sample(WORDS, 4)
    year, month, day = draw.randint(1990, 2030), draw.randint(10, 12), draw.randint(10, 28)
    name, number = draw.choice(NAMES), draw.randint(10**11, 10**18)
    code = "".join(draw.choices("0123456789abcdef", k=40))
    return [
        f"the {one} {number} of the {two}",
        f'{one} = "{number}" and so on',
        f"see https://www.{one}.com/{year}/{month}/{two}-{three}-{four} for more",
        f"see {one}.org/{two}/{three}-{number % 10**6} for more",
        f"from {year}-{month}-{day}/{year + 1}-{month}-{day} on",
        f"at {year}-{month}-{day}T10:20:30 the {one}",
        f"call +{number % 89 + 10}-{number % 900 + 100}-{number % 9000000 + 1000000} now",
        f"the file {one}/{two}/{three}_{four}_{day}.txt is there",
        f"{one}_{two}_{three}{day} = {four}",
        f"the {year}-{one}-{two}-{three} was good",
        f"commit {code} of the {one}",
        f"id {code[:8]}-{code[8:12]}-{code[12:16]}-{code[16:20]}-{code[20:32]} of the {one}",
        f"{name} = None\n",
        f"{name}: str, {one}: int",
        f'{name} = os.environ["{one}"]',
        f"{name} = self.{one}.{two}\n",
        f"{name}=get_{one}()\n",
        f"{name}: ${{{one.upper()}}}\n",
        f"{name}: <your {name}>",
        f"the {name}: {one} {two} and {three} of the {four}",
        f"A {name}: {one}, {two} or {three}.",
    ]


def examples() -> list[tuple[str, float]]:
    """Short texts, each with 1 if the values in it are secrets and 0 if they are harmless."""
    draw = random.Random(4)
    found = []
    for _ in range(COUNT):
        for value in _secret_values(draw):
            forms = QUOTED if " " in value else ASSIGNED
            found.append((draw.choice(forms).format(name=draw.choice(NAMES), value=value), 1.0))
        issued = ["AKIA" + "".join(draw.choices(string.ascii_uppercase + string.digits, k=16)), "ghp_" + "".join(draw.choices(string.ascii_letters + string.digits, k=36))]
        found += [(f"{draw.choice(WORDS)} {value} and so on", 1.0) for value in issued]
        found += [(text, 0.0) for text in _harmless_texts(draw)]
    return found
