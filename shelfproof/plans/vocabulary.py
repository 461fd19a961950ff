"""Keywords that the rules use to classify copies by material type."""

from dataclasses import dataclass

from shelfproof.functions.keywords import Cue, Keywords


@dataclass(frozen=True)
class Vocabulary:
    """Keyword lists. Override any of them to adapt the rules to local shelving conventions.

    A ``*_cue`` identifies a copy's material type. A ``*_sign`` is a broader match, used only to
    avoid flagging a copy on a bib of that type. A ``*_format`` identifies the bib's material type.
    """

    dvd_cue: Cue = Cue.on_item(Keywords(leading=("dvd",)))
    dvd_sign: Cue = Cue.on_item(Keywords(("movie", "video"), leading=("dvd",)))
    dvd_format: Cue = Cue.on_format("dvd")

    vhs_cue: Cue = Cue.on_item(Keywords(("vhs",)))
    vhs_sign: Cue = Cue.on_item(Keywords(("vhs", "movie", "video")))
    vhs_format: Cue = Cue.on_format("vhs")

    video_cue: Cue = Cue.on_item(Keywords(("vhs", "video", "movie"), leading=("dvd",)))
    video_format: Cue = Cue.on_format("dvd", "vhs", "blu")

    music_cue: Cue = Cue(
        label=Keywords(("music", "classical"), leading=("folk",), unless=("folktale",)),
        location=Keywords(("music",)),
        modifier=Keywords(("music",)),
    )
    music_sign: Cue = Cue(
        label=Keywords(
            ("music", "readalong", "singalong", "classical"), leading=("folk",)
        ),
        location=Keywords(("music", "singalong", "readalong")),
        modifier=Keywords(("music", "cd")),
    )
    music_format: Cue = Cue.on_format("music")

    large_print_cue: Cue = Cue.on_shelf(
        Keywords(("large", "lg", "sight"), leading=("lp",))
    )
    large_print_sign: Cue = Cue.on_shelf(
        Keywords(("large", "lg", "sight", "s.s."), leading=("lp",))
    )
    large_print_format: Cue = Cue.on_format("lpbook")

    audio_cue: Cue = Cue(
        label=Keywords(("cass", "aud", "disc", "mus", "disk"), leading=("cd",)),
        location=Keywords(("cas", "aud", "disc", "mus", "disk"), leading=("cd",)),
    )
    audio_format: Cue = Cue.on_format(
        "music", "casaudiobook", "cassette", "cd", "playaway", "kit"
    )
    audio_modifiers: tuple[str, ...] = ("AudioBooks", "CD")


STANDARD_VOCABULARY = Vocabulary()

# Match whole words only, to avoid large-print false positives such as "lg" in "Olga".
STRICT_LARGE_PRINT = Vocabulary(
    large_print_cue=Cue.on_shelf(
        Keywords(
            words=("lp", "lt", "large print", "large type", "lg type", "sight saving")
        )
    )
)
