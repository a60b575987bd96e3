"""Synthetic English sentences where context, rather than cue words, identifies person names."""

from random import Random
from string import Formatter

from tastemesh.llm.pii_patterns import CUE_WORDS, Span
from tastemesh.llm.starter import prose

# Common English words, keyed by template placeholder.
_WORDS = {
    "role": """actor agent analyst artist attorney brother captain chairman coach colleague daughter
        defendant detective director doctor driver editor engineer father founder friend governor
        husband journalist judge lawyer manager mayor minister mother neighbour nurse officer owner
        player president professor reporter researcher secretary senator singer sister son spokesman
        spokeswoman student suspect teacher victim wife witness writer""",
    "spoke": """added admitted agreed argued asked believes claimed confirmed denied died explained
        insisted joined laughed married noted recalled replied resigned retired said says smiled
        spoke testified thinks told warned won works wrote""",
    "treated": """appointed arrested awarded charged convicted elected fired hired injured
        interviewed invited killed promoted questioned sentenced""",
    "made": """article book directed edited founded led photo posted presented reported reviewed
        story submitted translated written""",
    "met": "agreed conversation dinner interview lunch meeting met spoke talked together worked",
    "thing": """access accounts agreement application area bank board building business care center
        city class client code college committee company conference control council county court
        data department design desk details development directory document education error event
        field file finance form foundation function group guide health help history home hospital
        index information institute issue key language library license list management market
        marketing media message method model module network news object office online operations
        options order page park payment policy portal price privacy product program project records
        relations report request research resources review rights sales school search section
        security server service services settings site software source standard state station status
        store string success support system table team terms type union university user value version
        view website world""",
    "quality": """active available central closed common current default different empty false final
        first free full general global good great human important international invalid last legal
        local main missing national new next none north old open optional other private public ready
        real same social south special technical true unique united unknown valid""",
    "handled": """added allowed bound called changed checked created defined deleted found given
        ignored installed listed loaded made needed passed provided published raised released removed
        required returned saved sent set shown stored supported updated used""",
    "do": """add ask call change check choose click create enter find get learn open print read
        remove return run see select send show start try update use visit write""",
    "joint": """after although any because before both each every however many more most now once
        only otherwise please since some such then these those thus under unless until where
        while""",
    "day": "monday tuesday wednesday thursday friday saturday sunday today yesterday",
    "place": "at from in near of on the to under",
    "naming": "author contact customer name name name named patient",
    "greeting": "dear hello hi",
    "small": """a all an and as but by for if in is it not of or that the there this to was we when
        who with you""",
}
_PERSON_TEMPLATES = [
    "{the} {role}, {person}, {spoke} {rest}",
    "{the} {role}, {person}, was {treated} {rest}",
    "{the} {role} {person} {rest}",
    "{Role} {person} {spoke} {rest}",
    "{rest} {Role} {person} {rest}",
    "{person} {spoke} {rest}",
    "{person} was {treated} on {Day}",
    "{person}, {the} {role} {place} {Made_up}, {spoke} {rest}",
    "{person}, who {spoke} {rest}",
    "{rest}, {spoke} {person}",
    "{rest}, according to {person}",
    "{made} by {person}",
    "{rest} {made} by {person} {rest}",
    "{made} by {person} and {person}",
    "{met} with {person} {rest}",
    "{met} with {person} {small} {rest}",
    "{Thing} {met} with {person} by {person}",
    "{rest} {met} with {person} and {person}",
    "{rest} {treated} {person} {rest}",
    "thanks to {person} for {rest}",
]
_NON_PERSON_TEMPLATES = [
    "{Naming} {Thing} {rest}",
    "{Naming} {Ordinary} {Thing} {rest}",
    "{rest} {naming}{mark} {Ordinary} {rest}",
    "{rest} {naming}{mark} {ordinary} {rest}",
    "{the} {naming} is {ordinary} {rest}",
    "{the} {naming} is {Ordinary} {rest}",
    "{made_up}({made_up}, {naming}) {Ordinary} {rest}",
    "{the} {thing} {naming} {made_up} {rest}",
    "{the} {thing} {naming} is {made_up} {rest}",
    '{the} {thing} {naming} "{Made_up}" {rest}',
    "{Greeting} {Thing}, {rest}",
    "{rest} {Ordinary} {Thing} {rest}",
    "{rest} {Made_up} {Thing} {rest}",
    "{rest} {Quality} {Made_up} {rest}",
    "{rest} {place} {Made_up} {Made_up} {rest}",
    "{rest} {Made_up} {Made_up} {thing} {rest}",
    "{do} {Made_up} {Made_up} {rest}",
    "{Made_up} {Made_up} is {handled} {rest}",
    "{Made_up} {Thing} {spoke} {rest}",
    "{rest} {handled} by {Made_up} {rest}",
    "{rest} {handled} with {Made_up} {Made_up}",
    "{made} by {Ordinary} {Thing}",
    "{met} with {Ordinary} {Thing} on {Day}",
    "{Ordinary} {Made_up} {rest}",
    "{Ordinary} {Ordinary} {Ordinary} {Ordinary}",
    "{stutter}",
    "{Made_up} {small} {rest}",
    "{rest} {small} {Made_up} {rest}",
]
_COMMON_WORD_GROUPS = ["thing", "thing", "quality", "handled", "do", "joint", "small"]


def generate_report_texts(
    count: int = 700, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``(text, spans)`` pairs that mix labelled names with capitalized common words."""
    rng = Random(f"worded {seed}")
    return [_generate_text(rng) for _ in range(count)]


def _generate_text(rng: Random) -> tuple[str, list[Span]]:
    templates = rng.choices(_PERSON_TEMPLATES, k=rng.randint(0, 4)) + rng.choices(
        _NON_PERSON_TEMPLATES, k=6
    )
    text, spans = "", []
    for template in rng.sample(templates, len(templates)):
        start = len(text)
        for literal, placeholder, _, _ in Formatter().parse(template):
            text += literal
            value = _fill_placeholder(rng, placeholder) if placeholder else ""
            if placeholder == "person":
                spans.append(("name", len(text), len(text) + len(value)))
            text += value
        text = (
            text[:start]
            + text[start].upper()
            + text[start + 1 :]
            + rng.choice([". ", ".\n"])
        )
    return text, spans


def _fill_placeholder(rng: Random, placeholder: str) -> str:
    """Generate text for a placeholder, capitalized if the placeholder name is capitalized."""
    if placeholder[0].isupper():
        return _fill_placeholder(rng, placeholder.lower()).capitalize()
    match placeholder:
        case "person":
            known_given_name = rng.choice(CUE_WORDS["given_name"].split()).title()
            given_name = (
                known_given_name
                if rng.random() < 0.1
                else _fill_placeholder(rng, "Made_up")
            )
            return f"{given_name} {_fill_placeholder(rng, 'Made_up')}"
        case "made_up":
            return prose.word(rng) + prose.word(rng) + rng.choice(["", *"cdeghkmstyz"])
        case "stutter":
            word = _fill_placeholder(
                rng, rng.choice(["Small", "Small", "Ordinary", "Spoke", "Role"])
            )
            return " ".join([word] * rng.randint(2, 8))
        case "ordinary":
            return _fill_placeholder(rng, rng.choice(_COMMON_WORD_GROUPS))
        case "rest":
            groups = rng.choices(
                ["small", "place", "ordinary", "made_up"], k=rng.randint(1, 4)
            )
            return " ".join(_fill_placeholder(rng, group) for group in groups)
        case "the":
            return rng.choice(
                ["the", "the", "the", "a", "her", "his", "my", "our", "their"]
            )
        case "mark":
            return rng.choice(["", "", ":", ",", ")", '"'])
    return rng.choice(_WORDS[placeholder].split())
