"""The two facility surveys, described as data.

Everything a job needs to know about a survey lives here: answer columns,
waves, entity projections, recodes and codebooks. The modelling and decoding
code in ``wavelake.plans`` is generic over these descriptions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# ---------------------------------------------------------------------------
# Mental health survey (MH)
# ---------------------------------------------------------------------------

# The 27 MH answer columns, in the order the staging table stores them.
MH_ANSWERS = (
    "mhintake", "settingip", "settingop", "facilitytype", "ownershp", "childad",
    "treatmt", "treatgrpthrpy", "treatcogthrpy", "treattraumathrpy",
    "alzhdementia", "srvc31", "specgrpeating", "traumaticbrain",
    "mhintcasemgmt", "mhchronic", "illnessmgmt", "primarycare", "fampsyched",
    "supphousing", "suppemploy", "mhlegal", "mhemgcy", "mhsuicide",
    "publicagency", "revchk1", "seniors",
)
# MH answers that are not yes/no services.
MH_NON_SERVICES = ("facilitytype", "ownershp", "publicagency")

# ---------------------------------------------------------------------------
# Substance abuse treatment survey (SA)
# ---------------------------------------------------------------------------

# The 14 canonical SA answers, in staging order.
SA_ANSWERS = (
    "ownershp", "ctypehi2", "ctype1", "otp", "treatmt", "srvc71", "ctypehi1",
    "ctyperc1", "srvc85", "signlang", "ctypeml", "lang16", "srvc108", "srvc113",
)
SA_NON_SERVICES = ("ownershp",)

# SA files were damaged by a whole-file replacement of the letter codes for
# Missing, Refused and Do not know; in 2017 the letter N was replaced as well.
# Letter -> replacement text, in the order the delivery applied them.
SA_LETTER_DAMAGE = (("M", "_1"), ("R", "_2"), ("D", "_3"))
SA_LETTER_DAMAGE_2017 = (("N", "_5"),)
SA_DAMAGE_2017_YEAR = 2017


def sa_damage(name: str, year: int) -> str:
    """The delivered (damaged) spelling of an upper-case name in a wave."""
    out = name.upper()
    for letter, code in SA_LETTER_DAMAGE:
        out = out.replace(letter, code)
    if year == SA_DAMAGE_2017_YEAR:
        for letter, code in SA_LETTER_DAMAGE_2017:
            out = out.replace(letter, code)
    return out.lower()


def sa_spellings(canonical: str) -> tuple[str, str]:
    """(spelling in ordinary waves, spelling in 2017) of a canonical answer."""
    return sa_damage(canonical, 2016), sa_damage(canonical, SA_DAMAGE_2017_YEAR)


# The SA source id is the damaged spelling of CASEID.
SA_SOURCE_ID_RAW = sa_damage("caseid", 2016)  # casei_3

# ---------------------------------------------------------------------------
# Codebooks: integer answer -> label. Codes not listed pass through as their
# digits; NULL stays NULL.
# ---------------------------------------------------------------------------

YES_NO = {0: "No", 1: "Yes"}
YES_NO_MISSING = {0: "No", 1: "Yes", -1: "Missing"}
# MH treatment, full decode job: adds -5 Refused.
MH_TREATMENT_FULL = {0: "No", 1: "Yes", -1: "Missing", -5: "Refused"}
# SA full codebook with its three non-answers.
SA_FULL = {0: "No", 1: "Yes", -1: "Missing", -2: "Refused", -3: "Do not know"}

# Ownership labels per survey.
MH_OWNERSHIP_LABELS = {1: "Private for-profit", 2: "Private non-profit", 3: "Public agency"}
SA_OWNERSHIP_LABELS = {
    1: "Private for-profit", 2: "Private non-profit", 3: "State government",
    4: "Local government", 5: "Tribal government", 6: "Federal government",
}


@dataclass(frozen=True)
class Entity:
    """One modelled entity of a survey.

    ``columns`` are the output names (upper case) after CASEID; ``sources``
    maps each output name to its canonical input column. ``yes_no`` lists
    output columns recoded 1/0 to Yes/No (anything else NULL); ``two_column``
    maps an output column to (yes source, no source): Yes where the first is
    1, else No where the second is 0, else NULL. ``decoded`` is
    the column the decode job relabels with ``codebook`` (full job) or
    ``preview_codebook`` (trial run). ``drop_on_decode`` leaves the typed
    decoded table. ``waves`` are the wave years modelled. ``sort_by`` is the
    column the stored table is ordered by.
    """

    survey: str
    name: str
    columns: tuple[str, ...]
    waves: tuple[int, ...]
    decoded: str
    codebook: dict[int, str]
    preview_codebook: dict[int, str]
    yes_no: tuple[str, ...] = ()
    drop_on_decode: tuple[str, ...] = ()
    sort_by: str = "CASEID"
    sources: dict[str, str] = field(default_factory=dict)
    two_column: dict[str, tuple[str, str]] = field(default_factory=dict)

    def source(self, column: str) -> str:
        return self.sources.get(column, column.lower())

    @property
    def table(self) -> str:
        return f"{self.survey.lower()}_{self.name}"

    @property
    def decoded_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.drop_on_decode)


MH_WAVES_MODELLED = (2014, 2015, 2016, 2017, 2018)
# The services model reads waves 2015-2018 only.
MH_SERVICE_WAVES = (2015, 2016, 2017, 2018)
SA_WAVES_MODELLED = (2014, 2015, 2016, 2017, 2018)

MH_INFORMATION = Entity(
    survey="MH", name="information",
    columns=("LST", "MHINTAKE", "SETTINGIP", "SETTINGOP", "FACILITYTYPE", "OWNERSHP", "CHILDAD"),
    waves=MH_WAVES_MODELLED, decoded="SETTINGIP", codebook=YES_NO, preview_codebook=YES_NO,
    yes_no=("MHINTAKE",), sort_by="LST",
)
MH_TREATMENT = Entity(
    survey="MH", name="treatment",
    columns=("TREATMT", "TREATGRPTHRPY", "TREATCOGTHRPY", "TREATTRAUMATHRPY", "ALZHDEMENTIA",
             "SRVC31", "SPECGRPEATING", "TRAUMATICBRAIN"),
    waves=MH_WAVES_MODELLED, decoded="TREATGRPTHRPY", codebook=MH_TREATMENT_FULL,
    preview_codebook=YES_NO_MISSING, drop_on_decode=("TREATCOGTHRPY",),
    # The No branch of TREATMT tests MHINTAKE, so TREATMT = 0 with MHINTAKE = 1
    # gives NULL; the stored tables and every analysis depend on this rule.
    two_column={"TREATMT": ("treatmt", "mhintake")},
)
MH_SERVICES = Entity(
    survey="MH", name="services",
    columns=("MHINTCASEMGMT", "MHCHRONIC", "ILLNESSMGMT", "PRIMARYCARE", "FAMPSYCHED",
             "SUPPHOUSING", "SUPPEMPLOY", "MHLEGAL", "MHEMGCY", "MHSUICIDE"),
    waves=MH_SERVICE_WAVES, decoded="MHLEGAL", codebook=YES_NO_MISSING,
    preview_codebook=YES_NO_MISSING, yes_no=("MHCHRONIC",),
)
SA_INFORMATION = Entity(
    survey="SA", name="information",
    columns=("STATE", "CTYPEHI2", "CTYPE1", "OWNERSHP"),
    waves=SA_WAVES_MODELLED, decoded="CTYPE1", codebook=YES_NO, preview_codebook=YES_NO,
    yes_no=("CTYPEHI2",), sort_by="STATE",
)
SA_TREATMENT = Entity(
    survey="SA", name="treatment",
    columns=("OTP", "TREATMT", "SRVC71", "CTYPEHI1", "CTYPERC1", "SRVC85"),
    waves=SA_WAVES_MODELLED, decoded="SRVC85", codebook=SA_FULL, preview_codebook=SA_FULL,
    yes_no=("TREATMT",),
)
SA_SERVICES = Entity(
    survey="SA", name="services",
    columns=("SIGNLANG", "CTYPEML", "LANG16", "SRVC108", "SRVC113"),
    waves=SA_WAVES_MODELLED, decoded="SRVC113", codebook=SA_FULL,
    preview_codebook=YES_NO_MISSING, yes_no=("SIGNLANG",),
)

MH_ENTITIES = (MH_INFORMATION, MH_TREATMENT, MH_SERVICES)
SA_ENTITIES = (SA_INFORMATION, SA_TREATMENT, SA_SERVICES)
ENTITIES = {e.table: e for e in MH_ENTITIES + SA_ENTITIES}

# The decoded SA treatment table lists its columns in the decode job's order.
DECODED_ORDER = {
    "sa_treatment": ("TREATMT", "SRVC71", "OTP", "CTYPEHI1", "CTYPERC1", "SRVC85"),
}


def decoded_columns(entity: Entity) -> tuple[str, ...]:
    return DECODED_ORDER.get(entity.table, entity.decoded_columns)
