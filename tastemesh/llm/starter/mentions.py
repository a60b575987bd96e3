"""Synthetic texts about fictional people, labelled with PII spans."""

import re
from collections.abc import Callable
from random import Random

from tastemesh.llm.pii_patterns import CASELESS_CUE_WORDS, CUE_WORDS, Span
from tastemesh.llm.starter import prose

# A sentence is a list of parts. Each part is plain text or a (PII type, text) tuple.
_Part = str | tuple[str, str]

_NON_PII_TEMPLATES = [
    "{Word} {Word}",
    "the {Word} {Word} {Word}",
    "the {Word} {Word}, {Word} {small}.0",
    "the {WORD} {Word}",
    "{WORD} {WORD}-{WORD} {small}.0",
    "{WORD}! {WORD}! {WORD}! {WORD}",
    "{WORD}! A! {WORD}! {WORD}. {WORD}",
    "{Word}",
    "{Word}",
    "{Word}{Word}",
    "{WORD}{word}",
    "{Word}-{word}",
    "A {word}. {Word}. A. {Word}",
    "{small}{small}.{small}.{small}{small}.{small} {word} {long}",
    "{small} {word}",
    "in {year}",
    "on {year}-0{small}-1{small}",
    "on {small} {Month} {year}",
    "{word} {long}",
    "{cue} {long}",
    "is {long} {long}",
    "+{small} ({small}{small}{small}) 555-{year}",
    "{Word}, {Word}",
    "{Word}.{small}@{word}.example.org",
    "the {cue} {word}",
    "{word} {cue}. {Word} {word}",
]
_PARTICLES = [
    "van der",
    "van den",
    "von der",
    "de la",
    "de los",
    "de",
    "du",
    "van",
    "von",
]
_NON_PII_CUE_GROUPS = """
    birth closing document greeting month naming naming naming number residence street street_prefix
""".split()
# The first of twenty consecutive letters of Hebrew, Arabic, Devanagari, Hangul and Chinese.
_CASELESS_LETTERS = "\u05d0\u0627\u0915\uac00\u4e00"
_CUE_GROUP_BY_WORD = {
    word: group for group, cue_words in CUE_WORDS.items() for word in cue_words.split()
}


def generate_labelled_texts(
    count: int = 800, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``(text, spans)`` pairs. About a quarter of the texts have no PII spans."""
    draw = Random(seed)
    return [_render_sentences(draw, _generate_sentences(draw)) for _ in range(count)]


def generate_uncased_texts(
    count: int = 800, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate pairs like `generate_labelled_texts`, with PII in lowercase and caseless scripts."""
    draw, texts = Random(f"uncased {seed}"), []
    for _ in range(count):
        sentences = _generate_sentences(draw)
        for generate_pii in draw.sample(
            [
                _generate_particle_name,
                _generate_particle_address,
                _generate_lowercase_name,
            ],
            2,
        ):
            sentences += generate_pii(draw)
        names = [
            part[1]
            for sentence in sentences
            for part in sentence
            if part[:1] == ("name",)
        ]
        for name in draw.sample(names, min(len(names), 2)):
            prefix = draw.choice(
                [_generate_opening(draw), _generate_non_pii_prefix(draw)]
            )
            sentences.append(
                [prefix, ("name", name.split()[-1].lower()), _generate_closing(draw)]
            )
        sentences += [
            [_generate_non_pii_prefix(draw), prose.word(draw), _generate_closing(draw)]
            for _ in range(3)
        ]
        sentences += [
            [
                _generate_opening(draw),
                _generate_particle_noise(draw),
                _generate_closing(draw),
            ]
            for _ in range(4)
        ]
        sentences.append(
            [draw.choice([str, str.lower])(prose.generate_phrase(draw, 20, 200))]
        )
        style = draw.choice([str, str.lower, _make_caseless_transform(draw)])
        if style is str:
            # In cased text, "miss" and "pierre" are ordinary words unless preceded by a cue.
            for group in ("title", "given_name"):
                prefix = (
                    f"{prose.generate_phrase(draw, 1, 3)} {_choose_cue(draw, group)}"
                )
                sentences.append([prefix, _generate_closing(draw)])
            to_lowercase = [
                sentences[-1],
                *_generate_lowercase_name(draw),
                *_generate_particle_address(draw),
            ]
            to_lowercase += [
                [_generate_proper_noun(draw), _generate_closing(draw)] for _ in range(2)
            ]
            to_lowercase += [
                [
                    _generate_opening(draw),
                    _generate_particle_noise(draw),
                    _generate_closing(draw),
                ]
                for _ in range(2)
            ]
            name = (
                "name",
                f"{_generate_proper_noun(draw)} {_generate_proper_noun(draw)}",
            )
            to_lowercase.append(
                [
                    _generate_cue_prefix(draw, "naming", [": ", " is "]),
                    name,
                    _generate_closing(draw),
                ]
            )
            sentences += [
                _apply_style(sentence, str.lower) for sentence in to_lowercase
            ]
        draw.shuffle(sentences)
        texts.append(
            _render_sentences(
                draw, [_apply_style(sentence, style) for sentence in sentences]
            )
        )
    return texts


def _apply_style(sentence: list[_Part], style: Callable[[str], str]) -> list[_Part]:
    return [style(p) if isinstance(p, str) else (p[0], style(p[1])) for p in sentence]


def _make_caseless_transform(draw: Random) -> Callable[[str], str]:
    """Return a function that maps all words, or only capitalized ones, to a caseless script."""
    base_codepoint = ord(draw.choice(_CASELESS_LETTERS))
    convert_all = draw.random() < 0.6
    cue_replacements = {}

    def convert_word(match: re.Match) -> str:
        word = match[0].lower()
        group = _CUE_GROUP_BY_WORD.get(word)
        if convert_all and group in CASELESS_CUE_WORDS:
            return cue_replacements.setdefault(
                word, draw.choice(CASELESS_CUE_WORDS[group].split())
            )
        if group or not (convert_all or match[0][0].isupper()):
            return match[0]
        return "".join(chr(base_codepoint + ord(letter) % 20) for letter in word)

    return lambda text: re.sub(r"\b[^\W\d]+\b", convert_word, text)


def _generate_particle_name(draw: Random) -> list[list[_Part]]:
    particle = draw.choice([draw.choice(_PARTICLES), _choose_cue(draw, "particle")])
    surname = f"{particle} {_generate_proper_noun(draw)}"
    full_name = f"{_generate_proper_noun(draw)} {surname}"
    title = _choose_cue(draw, "title").title() + draw.choice([". ", " "])
    prefix, name = draw.choice(
        [
            (
                _generate_opening(draw) + title,
                draw.choice([surname, surname, full_name]),
            ),
            (_generate_cue_prefix(draw, "naming", [": ", " is "]), full_name),
            (
                _generate_opening(draw),
                f"{_choose_cue(draw, 'given_name').title()} {surname}",
            ),
        ]
    )
    repeat_mentions = [("name", surname)] * draw.randint(0, 2)
    return [
        [prefix, ("name", name), _generate_closing(draw)],
        *_generate_mentions(draw, repeat_mentions),
    ]


def _generate_particle_address(draw: Random) -> list[list[_Part]]:
    number = draw.randint(1, 199)
    street_prefix = _choose_cue(draw, "street_prefix")
    particle = draw.choice([f"{draw.choice(_PARTICLES)} ", "de la ", ""])
    street = f"{draw.choice([street_prefix, street_prefix, street_prefix.title()])} {particle}{_generate_proper_noun(draw)}"
    address = draw.choice(
        [f"{number} {street}", f"{number} {street}", f"{street} {number}"]
    )
    prefix = draw.choice(
        [
            _generate_cue_prefix(draw, "residence", [": ", " at ", " is "]),
            _generate_opening(draw),
        ]
    )
    return [[prefix, ("address", address), _generate_closing(draw)]]


def _generate_lowercase_name(draw: Random) -> list[list[_Part]]:
    """Generate a cased sentence containing a lowercase name."""
    full_name = (
        f"{_choose_cue(draw, 'given_name')} {_generate_proper_noun(draw).lower()}"
    )
    prefix, name = draw.choice(
        [
            (
                f"{_generate_opening(draw)}{_choose_cue(draw, 'title').title()}. ",
                full_name.split()[-1],
            ),
            (
                f"{_choose_cue(draw, 'greeting').title()} ",
                draw.choice([full_name, full_name.split()[0]]),
            ),
            (_generate_cue_prefix(draw, "naming", [": ", " ", " is "]), full_name),
        ]
    )
    return [[prefix, ("name", name), _generate_closing(draw)]]


def _generate_particle_noise(draw: Random) -> str:
    """Generate particles outside any name: consecutive, repeated, or mixed with punctuation."""
    particles = [_choose_cue(draw, "particle") for _ in range(draw.randint(1, 4))]
    mixed = draw.sample(
        [*particles, *prose.words(draw, 2), _generate_proper_noun(draw)],
        len(particles) + 2,
    )
    punctuated = [
        word + draw.choice(["", ",", "."]) + draw.choice('#%&*;)"') for word in mixed
    ]
    return " ".join(
        draw.choice(
            [
                particles,
                particles,
                mixed,
                punctuated,
                particles[:1] * draw.randint(2, 20),
            ]
        )
    )


def _generate_non_pii_prefix(draw: Random) -> str:
    """Generate a sentence prefix whose cue word does not signal PII, as in "the customer pays"."""
    words = [
        *prose.words(draw, draw.randint(0, 3)),
        _choose_cue(draw, draw.choice(_NON_PII_CUE_GROUPS)),
    ]
    return f"{' '.join(words).capitalize()} "


def _generate_sentences(draw: Random) -> list[list[_Part]]:
    sentences = [[_generate_filler(draw)] for _ in range(draw.randint(2, 8))]
    # Add recurring capitalized words to mimic sentence openers and non-person entities.
    for _ in range(draw.randint(1, 2)):
        word = draw.choice(
            [_generate_proper_noun(draw)] * 5
            + [_generate_proper_noun(draw) + _generate_proper_noun(draw)]
        )
        variants = draw.choice([[word], [word], [word.upper()], [word, word.upper()]])
        sentences += _generate_mentions(
            draw, draw.choices(variants, k=draw.choice([1, 2, 2, 3, 5]))
        )
    if draw.random() < 0.5:
        sentences += [[_generate_filler(draw)]] * draw.choice([2, 2, 3, 8])
    sentences += [[draw.choice("AIY")] for _ in range(draw.randint(0, 2))]
    if draw.random() < 0.05:
        sentences.append(
            [" ".join([_generate_proper_noun(draw)] * draw.randint(3, 30))]
        )
    if draw.random() < 0.75:
        for _ in range(draw.randint(1, 2)):
            sentences += _generate_person(draw)
        for generate_pii in draw.sample(
            [_generate_address, _generate_id_number, _generate_birth_date],
            draw.randint(0, 2),
        ):
            sentences += generate_pii(draw)
    draw.shuffle(sentences)
    return sentences


def _render_sentences(
    draw: Random, sentences: list[list[_Part]]
) -> tuple[str, list[Span]]:
    text, spans = "", []
    for sentence in sentences:
        for part in sentence:
            if isinstance(part, tuple):
                pii_type, part = part
                spans.append((pii_type, len(text), len(text) + len(part)))
            text += part
        text += draw.choice([". ", ". ", ".\n"])
    return text, spans


def _generate_person(draw: Random) -> list[list[_Part]]:
    known_given_name = _choose_cue(draw, "given_name").title()
    surname = _generate_proper_noun(draw)
    given_name = draw.choice(
        [known_given_name, _generate_proper_noun(draw), _generate_proper_noun(draw)]
    )
    initial = draw.choice("BCDFGJKLMPRSTW")
    surname = draw.choice(
        [surname] * 8 + [f"{surname}-{_generate_proper_noun(draw)}", f"O'{surname}"]
    )
    full_name = draw.choice(
        [f"{given_name} {surname}"] * 7 + [f"{given_name} {initial}. {surname}"]
    )
    title = _choose_cue(draw, "title").title() + draw.choice([". ", " "])
    prefix, name = draw.choice(
        [
            (_generate_opening(draw) + title, surname),
            (_generate_opening(draw) + title, draw.choice([surname, full_name])),
            (
                f"{_choose_cue(draw, 'greeting').title()} ",
                draw.choice([given_name, full_name]),
            ),
            (f"{_choose_cue(draw, 'closing').title()}, ", full_name),
            (_generate_cue_prefix(draw, "naming", [": ", " "]), full_name),
            (_generate_cue_prefix(draw, "naming", [" is "]), full_name),
            *[(_generate_opening(draw), f"{known_given_name} {surname}")] * 3,
        ]
    )
    variants = [
        name,
        *[name.split()[-1]] * 4,
        name.split()[0],
        name.split()[-1].upper(),
    ]
    repeat_mentions = [
        ("name", variant)
        for variant in draw.choices(variants, k=draw.choice([0, 1, 1, 2, 3, 6]))
    ]
    return [
        [prefix, ("name", name), _generate_closing(draw)],
        *_generate_mentions(draw, repeat_mentions),
    ]


def _generate_address(draw: Random) -> list[list[_Part]]:
    number = draw.choice([draw.randint(1, 99), draw.randint(1, 1800)])
    street = _generate_proper_noun(draw)
    address = draw.choice(
        [
            *[f"{number} {street} {_choose_cue(draw, 'street').title()}"] * 3,
            f"{street} {_choose_cue(draw, 'street').title()} {number}",
            f"{number} {_choose_cue(draw, 'street_prefix').title()} {street}",
            f"{_choose_cue(draw, 'street_prefix').title()} {street} {number}",
        ]
    )
    prefix = draw.choice(
        [
            _generate_cue_prefix(draw, "residence", [": ", " at ", " is "]),
            _generate_opening(draw),
        ]
    )
    return [[prefix, ("address", address), _generate_closing(draw)]]


def _generate_id_number(draw: Random) -> list[list[_Part]]:
    digits = str(draw.randrange(10**8, 10**9))
    dashed = f"{digits[:3]}-{digits[3:5]}-{digits[5:]}"
    id_part = (
        "id_number",
        draw.choice([dashed, digits, f"X{digits}", f"DE{digits}{digits}"]),
    )
    prefix = _generate_cue_prefix(
        draw, "document", [": ", " ", " is ", " number ", " number is ", " nr. "]
    )
    if id_part[1] == dashed and draw.random() < 0.4:
        prefix = _generate_opening(draw)
    return [
        [prefix, id_part, _generate_closing(draw)],
        *_generate_mentions(draw, [id_part] * draw.randint(0, 1)),
    ]


def _generate_birth_date(draw: Random) -> list[list[_Part]]:
    day = draw.randint(10, 28)
    month = draw.randint(1, 12)
    year = draw.randint(1930, 2015)
    month_name = _choose_cue(draw, "month").title()
    variants = [f"{year}-{month:02}-{day}", f"{day}/{month}/{year}"]
    variants += [f"{day} {month_name} {year}", f"{month_name} {day}, {year}"]
    prefix = _generate_cue_prefix(draw, "birth", [": ", " ", " on ", " is "])
    return [[prefix, ("birth_date", draw.choice(variants)), _generate_closing(draw)]]


def _generate_mentions(draw: Random, parts: list[_Part]) -> list[list[_Part]]:
    """Generate one sentence per part, with no contextual cue to its type."""
    return [[_generate_opening(draw), part, _generate_closing(draw)] for part in parts]


def _generate_filler(draw: Random) -> str:
    if draw.random() < 0.4:
        return prose.generate_phrase(draw, 1, draw.choice([1, 8]))
    return (
        _generate_opening(draw)
        + draw.choice(_NON_PII_TEMPLATES).format_map(_PlaceholderValues(draw))
        + _generate_closing(draw)
    )


class _PlaceholderValues:
    """Mapping for `str.format_map` that generates a new value on each placeholder lookup."""

    def __init__(self, draw: Random):
        self._fillers = {
            "word": lambda: prose.word(draw),
            "Word": lambda: _generate_proper_noun(draw),
            "WORD": lambda: prose.words(draw, 1)[0].upper(),
            "Month": lambda: _choose_cue(draw, "month").title(),
            "cue": lambda: _choose_cue(
                draw, draw.choice(["naming", "street", "document", "link"])
            ),
            "small": lambda: draw.randint(1, 9),
            "year": lambda: draw.randint(1950, 2030),
            "long": lambda: draw.randrange(10**5, 10**16),
        }

    def __getitem__(self, placeholder: str) -> object:
        return self._fillers[placeholder]()


def _generate_cue_prefix(draw: Random, group: str, separators: list[str]) -> str:
    opening = _generate_opening(draw)
    cue = _choose_cue(draw, group)
    cue = draw.choice([cue if opening else cue.title()] * 3 + [cue.upper()])
    return opening + cue + draw.choice(separators)


def _generate_opening(draw: Random) -> str:
    return f"{prose.generate_phrase(draw, 1, 4)} " if draw.random() < 0.65 else ""


def _generate_closing(draw: Random) -> str:
    suffix = " ".join(prose.words(draw, draw.randint(1, 4)))
    return draw.choice(["", f" {suffix}", f" {suffix}", f", {suffix}"])


def _choose_cue(draw: Random, group: str) -> str:
    return draw.choice(CUE_WORDS[group].split())


def _generate_proper_noun(draw: Random) -> str:
    return (prose.word(draw) + prose.word(draw)).title()
