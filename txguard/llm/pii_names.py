"""Pattern-based candidate generation for person names, with gazetteers and cues for labeling."""

from collections.abc import Iterator

import regex

# Gazetteers, used only to vote on candidates and never to generate them.
GIVEN_NAMES = frozenset(
    "Ahmed Alice Barbara Carlos Carmen Charles Daniel David Elizabeth Emily Fatima Hans James "
    "Jennifer Jessica John Jorge Joseph Juan Klaus Linda Maria Marie Mary Michael Mohammed Olga "
    "Patricia Pierre Priya Richard Robert Sarah Sophie Susan Thomas William Wolfgang".split()
)
FAMILY_NAMES = frozenset(
    "Chen Davis Dubois Garcia García Ivanov Johnson Jones Khan Kim Kumar Lee Lopez López Martin "
    "Miller Müller Patel Rodriguez Rossi Schmidt Silva Singh Smith Taylor Wang Williams".split()
)
# Words that indicate the name of an organisation, place or document.
NON_PERSON_WORDS = frozenset(
    "Agreement Association Avenue Bank Center Centre City College Committee Commons Company "
    "Corporation Council Customer Department Foundation Group Hospital Inc Institute Lake Licence "
    "License Ltd Ministry Museum National News Office Policy Press Project River Road School "
    "Service Services Software States Street Support Team Times United University".split()
)

_TITLE = r"(?:Mr|Mrs|Ms|Mx|Dr|Prof|Herr|Frau|Mme|Sra?)\b\.?"
_INTRODUCTION = rf"\b(?:{_TITLE}|[Nn]ame is|[Nn]ame:)"
_CONTACT_CUE = (
    r"\b(?i:ask|attn|author|call|contact|dear|e-?mail|hello|regards|sincerely|thanks)\b"
)
_FUNCTION_WORD = r"(?:And|At|But|By|For|From|If|In|On|The|Then|This|To|When|With)\b"
_WORD = (
    rf"(?!{_TITLE}|{_CONTACT_CUE}|{_FUNCTION_WORD})(?:O')?\p{{Lu}}\p{{Ll}}[\p{{L}}-]*+"
)
_NEXT_WORD = rf"(?: (?:\p{{Lu}}\. |(?:bin|da|de|van|von) )?{_WORD})"
_NAME_PATTERN = regex.compile(
    rf"(?=\p{{Lu}})(?<![\w'-])(?:{_WORD}{_NEXT_WORD}++|(?<={_INTRODUCTION} ){_WORD})"
)

HINT = rf"(?:{_INTRODUCTION}|\p{{Lu}}[\pL-]+(?: [a-z]{{2,3}})?) \p{{Lu}}"
DISTINCTIVE_FORM = r"\w+ [A-Z]\. [\w'-]+|\w+ (?:O'|Ma?c)[A-Z]\w+"
PRECEDING_CUES = (
    rf"(?:{_INTRODUCTION}|{_CONTACT_CUE}[:,]?|\b(?i:signed|written) by)\s\Z"
)
FOLLOWING_CUES = r",? (?:aged|said|says|told|was born|wrote)\b| [<(][\w.+-]+@"
NEGATIVE_CUES = r"(?i)\b(?:an?|at|in|near|our|the) \Z"


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of consecutive capitalised words, or of one such word after a title or name cue."""
    return (match.span() for match in _NAME_PATTERN.finditer(text))


def is_possible(name: str) -> bool | None:
    """Return False for likely headings (over four words) and non-person names, else None to abstain."""
    words = name.split()
    return None if len(words) <= 4 and NON_PERSON_WORDS.isdisjoint(words) else False


def is_listed(name: str) -> bool:
    words = name.split()
    return words[0] in GIVEN_NAMES or words[-1] in FAMILY_NAMES
