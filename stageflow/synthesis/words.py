"""Generate synthetic text. Names and places are built from random syllables and are meant to be fictional."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, expr

from stageflow.functions.draws import RandomDraws

# Values to sample for skills and track names.
SKILLS = (
    "Accessibility",
    "Backend Services",
    "Cloud Operations",
    "Data Modelling",
    "Databases",
    "Electronics",
    "Game Design",
    "Interface Design",
    "Machine Learning",
    "Mobile Apps",
    "Product Strategy",
    "Robotics",
    "Security",
    "Statistics",
    "Web Frontends",
)
TRACK_NAMES = (
    "Civic Services",
    "Clean Energy",
    "Creative Tools",
    "Digital Health",
    "Fair Payments",
    "Learning",
    "Open Science",
    "Urban Mobility",
)

# Use a reserved example domain so that generated addresses cannot reach real recipients.
DOMAIN = "example.org"

_SYLLABLES = "ba bel da dor fen ga hal ka kel la lin ma mor na nor pa ra rin sa sol ta tor va vel".split()
_WORDS = (
    "alert archive board budget chart city data delivery garden guide journal library map market meter "
    "network open planner route sensor shared simple tracker water"
).split()


def random_name(rng: RandomDraws, salt: str) -> Column:
    prefix = rng.choices(
        f"{salt} start", 1, [syllable.title() for syllable in _SYLLABLES]
    )
    return concat(*prefix, *rng.choices(salt, 2, _SYLLABLES))


def full_name(rng: RandomDraws) -> Column:
    return concat_ws(
        " ", random_name(rng, "given name"), random_name(rng, "family name")
    )


def email(role: str) -> Column:
    """Build an email address from ``full_name``, adding ``role`` and ``id`` to make it unique across tables."""
    return expr(
        f"concat(replace(lower(full_name), ' ', '.'), '.{role}', id, '@{DOMAIN}')"
    )


def random_phrase(rng: RandomDraws, salt: str, num_words: int) -> Column:
    return concat_ws(" ", *rng.choices(salt, num_words, _WORDS))


def skills(rng: RandomDraws, min_count: int, max_count: int) -> Column:
    """Sample between ``min_count`` and ``max_count`` distinct skills."""
    return rng.distinct_choices(
        "skills", rng.between("skill count", min_count, max_count), SKILLS
    )
