"""Charset decoding for payloads. Spark's `decode` supports too few charsets and fails on invalid bytes."""

# Python codec -> names and aliases in the IANA charset registry. Names that follow a pattern are generated below.
_REGISTERED_NAMES = {
    "utf-8": "UTF-8 csUTF8",
    "utf-7": "UTF-7 csUTF7",
    "ascii": "US-ASCII iso-ir-6 ANSI_X3.4-1968 ANSI_X3.4-1986 ISO_646.irv:1991 ISO646-US us IBM367 cp367 csASCII",
    "iso8859-1": "ISO_8859-1:1987 iso-ir-100 latin1 l1 IBM819 CP819 csISOLatin1",
    "iso8859-2": "ISO_8859-2:1987 iso-ir-101 latin2 l2 csISOLatin2",
    "iso8859-3": "ISO_8859-3:1988 iso-ir-109 latin3 l3 csISOLatin3",
    "iso8859-4": "ISO_8859-4:1988 iso-ir-110 latin4 l4 csISOLatin4",
    "iso8859-5": "ISO_8859-5:1988 iso-ir-144 cyrillic csISOLatinCyrillic",
    "iso8859-6": "ISO_8859-6:1987 iso-ir-127 ECMA-114 ASMO-708 arabic csISOLatinArabic",
    "iso8859-7": "ISO_8859-7:1987 iso-ir-126 ELOT_928 ECMA-118 greek greek8 csISOLatinGreek",
    "iso8859-8": "ISO_8859-8:1988 iso-ir-138 hebrew csISOLatinHebrew",
    "iso8859-9": "ISO_8859-9:1989 iso-ir-148 latin5 l5 csISOLatin5",
    "iso8859-10": "ISO-8859-10 iso-ir-157 l6 ISO_8859-10:1992 csISOLatin6 latin6",
    "iso8859-11": "TIS-620 csTIS620 ISO-8859-11",
    "iso8859-13": "ISO-8859-13 csISO885913",
    "iso8859-14": "iso-ir-199 ISO_8859-14:1998 latin8 iso-celtic l8 csISO885914",
    "iso8859-15": "Latin-9 csISO885915",
    "iso8859-16": "iso-ir-226 ISO_8859-16:2001 latin10 l10 csISO885916",
    "koi8-r": "KOI8-R csKOI8R",
    "koi8-u": "KOI8-U csKOI8U",
    "mac-roman": "macintosh mac csMacintosh",
    "hp-roman8": "hp-roman8 roman8 r8 csHPRoman8",
    "shift-jis": "Shift_JIS MS_Kanji csShiftJIS",
    "cp932": "Windows-31J csWindows31J",
    "euc-jp": "EUC-JP Extended_UNIX_Code_Packed_Format_for_Japanese csEUCPkdFmtJapanese",
    "iso2022-jp": "ISO-2022-JP csISO2022JP",
    "iso2022-jp-2": "ISO-2022-JP-2 csISO2022JP2",
    "euc-kr": "EUC-KR csEUCKR KS_C_5601-1987 iso-ir-149 KS_C_5601-1989 KSC_5601 korean csKSC56011987",
    "iso2022-kr": "ISO-2022-KR csISO2022KR",
    "gb2312": "GB2312 csGB2312 GB_2312-80 iso-ir-58 chinese csISO58GB231280",
    "gbk": "GBK CP936 MS936 windows-936 csGBK",
    "gb18030": "GB18030 csGB18030",
    "hz": "HZ-GB-2312",
    "big5": "Big5 csBig5",
    "big5hkscs": "Big5-HKSCS csBig5HKSCS",
}

# (codec template, name templates, numbers to substitute)
_REGISTERED_FAMILIES = [
    ("iso8859-{0}", "ISO-8859-{0} ISO_8859-{0}", [*range(1, 10), 14, 15, 16]),
    (
        "iso8859-{0}",
        "ISO-8859-{0}-E ISO_8859-{0}-E csISO8859{0}E ISO-8859-{0}-I ISO_8859-{0}-I csISO8859{0}I",
        [6, 8],
    ),
    ("cp{0}", "windows-{0} cswindows{0}", [874, *range(1250, 1259)]),
    (
        "cp{0}",
        "IBM{0} cp{0}",
        [
            "037",
            273,
            424,
            437,
            500,
            775,
            850,
            852,
            855,
            857,
            *range(860, 867),
            869,
            1026,
        ],
    ),
    ("cp{0}", "{0}", [437, 850, 852, 855, 857, 860, 861, 862, 863, 865, 866, 869]),
    (
        "cp{0}",
        "csIBM{0}",
        ["037", 273, 424, 500, 855, 857, 860, 861, 863, 864, 865, 866, 869, 1026],
    ),
    ("utf-{0}", "UTF-{0} csUTF{0}", [16, 32]),
    ("utf-{0}-be", "UTF-{0}BE csUTF{0}BE", [16, 32]),
    ("utf-{0}-le", "UTF-{0}LE csUTF{0}LE", [16, 32]),
]


def _build_codec_lookup() -> dict[str, str]:
    expanded = [
        (codec.format(n), names.format(n))
        for codec, names, numbers in _REGISTERED_FAMILIES
        for n in numbers
    ]
    return {
        name: codec
        for codec, names in [*_REGISTERED_NAMES.items(), *expanded]
        for name in names.lower().split()
    }


_CODECS = _build_codec_lookup()


def find_codec(charset: str | None) -> str | None:
    """Return the Python codec for a registered charset name, or None. The name must match exactly, ignoring case."""
    return _CODECS.get(charset.lower()) if charset and charset.isascii() else None


def decode(
    payload: bytes | None, charset: str | None, fallback: str | None = None
) -> str | None:
    """Decode a payload, replacing invalid bytes with U+FFFD.

    If the charset is unknown, use the `fallback` codec, or return None if there is no fallback.
    """
    codec = find_codec(charset) or fallback
    return (
        None if payload is None or codec is None else payload.decode(codec, "replace")
    )
