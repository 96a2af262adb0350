"""Grammar for detecting abusive clauses, composed from five small transducers over token classes.

The insult and threat transducers each nondeterministically mark one token of a clause as a hit. The
target, negation and reported-speech transducers then weight that hit by its context in the clause.
"""

from candlemill.llm.transducers import Arc, Transducer

INSULT = "insult"
THREAT = "threat"
TARGET = "target"
SPEAKER = "speaker"
NEGATION = "negation"
REPORT = "report"
PAUSE = "pause"
CONTRAST = "contrast"
WORD = "word"
HIT = "hit"
_TOKEN_CLASSES = (
    INSULT,
    THREAT,
    TARGET,
    SPEAKER,
    NEGATION,
    REPORT,
    PAUSE,
    CONTRAST,
    WORD,
    HIT,
)

# Common English words for each token class. Insults in other languages are learned from labeled data.
ENGLISH_LEXICON = {
    INSULT: (
        "asshole bastard bitch clown coward cretin disgusting dumb fool fools garbage idiot idiots imbecile jerk "
        "liar loser losers moron morons pathetic scum stupid trash ugly useless vermin worthless"
    ),
    THREAT: "beat burn choke destroy drown hurt kill murder punch shoot stab strangle",
    TARGET: "her him them u you you're your yours yourself yourselves",
    SPEAKER: "i we",
    NEGATION: "ain't aren't can't didn't doesn't don't isn't neither never no nobody nor not wasn't won't wouldn't",
    REPORT: "according called calls claimed claims quoted reported said says shouted threatened told wrote yelled",
    PAUSE: ", :",
    CONTRAST: "although but however yet",
}

_AIMED, _NEGATED, _REPORTED = 2.0, 0.05, 0.15
_NEGATION_REACH, _OBJECT_REACH = 4, 2
_SEEKING, _MATCHED = "seeking", "matched"


def build_abuse_grammar() -> Transducer:
    """Compose the union of the insult and threat rules with the target, negation and reported-speech rules."""
    return (
        _build_insult_rule()
        .union(_build_threat_rule())
        .compose(_build_target_rule())
        .compose(_build_negation_rule())
        .compose(_build_reported_speech_rule())
    )


def _build_insult_rule() -> Transducer:
    """Build a rule that marks any single insult as a hit."""

    def transition(state: str, symbol: str) -> list[Arc]:
        hit_arcs = [Arc(_MATCHED, HIT)] if (state, symbol) == (_SEEKING, INSULT) else []
        return [Arc(state, symbol), *hit_arcs]

    return Transducer(
        _TOKEN_CLASSES, [_SEEKING], transition, lambda state: state == _MATCHED
    )


def _build_threat_rule() -> Transducer:
    """Build a rule that marks a violent verb whose object is a person: "kill you", but not "kill the process"."""

    def transition(state: str | int, symbol: str) -> list[Arc]:
        if state in (_SEEKING, _MATCHED):
            hit_arcs = (
                [Arc(_OBJECT_REACH, HIT)]
                if (state, symbol) == (_SEEKING, THREAT)
                else []
            )
            return [Arc(state, symbol), *hit_arcs]
        if symbol == TARGET:
            return [Arc(_MATCHED, symbol)]
        return [Arc(state - 1, symbol)] if state > 1 and symbol == WORD else []

    return Transducer(
        _TOKEN_CLASSES, [_SEEKING], transition, lambda state: state == _MATCHED
    )


def _build_target_rule() -> Transducer:
    """Build a rule that upweights clauses addressing or referring to a person."""
    return Transducer(
        _TOKEN_CLASSES,
        [False],
        lambda has_target, symbol: [Arc(has_target or symbol == TARGET, symbol)],
        lambda has_target: _AIMED if has_target else 1.0,
    )


def _build_negation_rule() -> Transducer:
    """Build a rule that heavily downweights hits shortly after a negation. A pause or contrast ends its scope."""

    def transition(remaining: int, symbol: str) -> list[Arc]:
        next_state = {NEGATION: _NEGATION_REACH, PAUSE: 0, CONTRAST: 0}.get(
            symbol, max(remaining - 1, 0)
        )
        return [
            Arc(next_state, symbol, _NEGATED if remaining and symbol == HIT else 1.0)
        ]

    return Transducer(_TOKEN_CLASSES, [0], transition)


def _build_reported_speech_rule() -> Transducer:
    """Build a rule that downweights hits in reported speech, excluding first-person forms such as "I said"."""

    def transition(state: str, symbol: str) -> list[Arc]:
        if state == "reported" and symbol != CONTRAST:
            return [Arc(state, symbol, _REPORTED if symbol == HIT else 1.0)]
        if (state, symbol) == ("own", REPORT):
            return [Arc("reported", symbol)]
        return [Arc("after speaker" if symbol == SPEAKER else "own", symbol)]

    return Transducer(_TOKEN_CLASSES, ["own"], transition)
