"""Controlled vocabularies of the archive: statuses, file extensions, licence names and search terms."""

# The four download statuses that a catalogue file can have.
SUCCEEDED = "SUCCEEDED"
FAILED_SERVER = "FAILED_SERVER_UNRESPONSIVE"
FAILED_LOGIN = "FAILED_LOGIN_REQUIRED"
FAILED_LARGE = "FAILED_TOO_LARGE"
STATUSES = (SUCCEEDED, FAILED_SERVER, FAILED_LOGIN, FAILED_LARGE)

# Statuses that retrying the download would not change.
TERMINAL_STATUSES = (SUCCEEDED, FAILED_LOGIN, FAILED_LARGE)

# Extensions of project files written by qualitative data analysis programs.
ANALYSIS_EXTENSIONS = tuple(
    "qdpx qdc mqda mqbac mqtc mqex mqmtr mx24 mx24bac mc24 mex24 mx22 mex22 mx20 mx18 mx12 mx11 mx5 mx4 mx3 mx2 m2k "
    "loa sea mtr mod nvp nvpx atlasproj hpr7 ppj pprj qlt f4p qpd".split()
)

# Extensions of primary data: transcripts, recordings, images and tables.
PRIMARY_EXTENSIONS = tuple(
    "pdf txt rtf docx doc odt mp3 mp4 wav m4a jpg jpeg png tiff xlsx xls csv".split()
)

# A licence is open if its lower-cased text contains one of these.
OPEN_LICENSE_TOKENS = (
    "cc0",
    "cc by",
    "cc-by",
    "creative commons",
    "public domain",
    "open data commons",
    "odc",
    "pddl",
    "odbl",
    "mit",
    "apache",
    "gpl",
)

# Canonical licence names mapped to the lower-case substrings that identify them. The first match wins.
LICENSE_FRAGMENTS = {
    "CC0": ("cc0", "public domain"),
    "CC BY-NC-ND": ("cc by-nc-nd",),
    "CC BY-NC-SA": ("cc by-nc-sa",),
    "CC BY-NC": ("cc by-nc",),
    "CC BY-ND": ("cc by-nd",),
    "CC BY-SA": ("cc by-sa",),
    "CC BY": ("cc by", "cc-by"),
    "ODbL": ("odbl",),
    "ODC-By": ("odc-by",),
    "PDDL": ("pddl",),
}

# Terms that a harvest is expected to search for: analysis file formats, then research methods.
SEARCH_TERMS = (
    *"qdpx qdc mqda mqex mx24 mx22 mx20 mx18 mx12 nvivo nvp nvpx atlasti atlasproj hpr7 ppj pprj qlt f4p qpd".split(),
    "qualitative research",
    "interview study",
    "interview transcript",
    "qualitative data analysis",
    "thematic analysis",
    "grounded theory",
)
