"""Rule sets for structuring and de-identifying report text.

A rule set is an ordered tuple of :class:`Rule`.  Removal rules delete every
match; extraction rules store the first capture in ``extracted_<key>`` and
delete all matches.  The order is the execution order and must never change:
later rules see only the text earlier rules left, and several rules rely on
that (the age and room rules match what is exposed once sex and ward are gone).

Policies say how an extracted or existing column is de-identified.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from .functions.text import count_groups

POLICIES = ("pseudonymization", "anonymization", "no_apply")
METHODS = (
    "fpe_numeric",
    "fpe_alphanumeric",
    "hash",
    "serial_number",
    "month_to_first_day",
    "year_to_january_first",
    "age_to_5year_group",
    "age_to_10year_group",
    "masking",
)


@dataclass(frozen=True)
class Guard:
    """When the capture contains ``token``, the field becomes ``''`` and only
    ``label`` (a Python-syntax pattern) is deleted, so the next heading that an
    empty field swallowed stays in the text."""

    token: str
    label: str


@dataclass(frozen=True)
class Rule:
    key: str
    pattern: str
    kind: str = "extract"  # "extract" or "remove"
    guard: Guard | None = None
    policy: str = "no_apply"
    method: str | None = None
    mask: str | None = None
    holds: str = ""  # plain text in every match of a removal rule; a text without it is not searched
    # How every match of a removal rule ends, if only white space and one other character come before that.
    ends: str = ""

    def __post_init__(self) -> None:
        if self.kind not in ("extract", "remove"):
            raise ValueError(f"rule {self.key!r}: unknown kind {self.kind!r}")
        if self.kind == "extract" and count_groups(self.pattern) != 1:
            raise ValueError(f"rule {self.key!r}: an extraction rule needs exactly one capture group")
        if self.policy not in POLICIES:
            raise ValueError(f"rule {self.key!r}: unknown policy {self.policy!r}")
        if self.policy != "no_apply" and self.method not in METHODS:
            raise ValueError(f"rule {self.key!r}: unknown or missing method {self.method!r}")


# E-signature sentence of the shipped pathology layout.
SHIPPED_SIGNATURE = r"이\s*결과지는\s*전자서명법에\s*의하여\s*전자서명된\s*문서입니다."


def removal_rules(institution: str, signature: str = SHIPPED_SIGNATURE) -> tuple[Rule, ...]:
    """The five boilerplate rules, in order: title, e-signature sentence,
    repeated page header (institution line through the specimen line),
    two-line footer and a trailing one-digit ``n / m`` page number."""
    # Most reports have one page and no header; the letters that end the institution's pattern tell.
    ending = re.search("[가-힣]*$", institution)[0] if "|" not in institution else ""
    return (
        Rule("title", r"^(?P<title>조직병리\s*검사\s*결과지)", kind="remove"),
        Rule("signature", f"(?P<signature>{signature})", kind="remove"),
        Rule("duplicated_block", f"(?P<duplicated_block>{institution}[\\s\\S]*?검 체\\s*:[^\\n]*\\n)", kind="remove", holds=ending),
        Rule("footer", f"(?P<footer>(?:^|\\r?\\n)\\s*{institution}[^\\r\\n]*\\r?\\n[^\\r\\n]*\\r?\\n)", kind="remove", holds=ending),
        Rule("page_number", r"\s+(?P<page_number>\d{1}\s*/\s*\d{1})\s*$", kind="remove", ends=r"/\s*\d\s*$"),
    )


# The 25 extraction rules of the pathology layout, in execution order, with the
# shipped de-identification policy of each field.
PATHOLOGY_FIELDS: tuple[Rule, ...] = (
    Rule("icd_code", r"\s*상 병\s*:\s*(?P<icd_code>.*)$"),
    Rule("exam", r"^\s*검 사\s*:\s*(?P<exam>.*)$"),
    Rule("specimen", r"^\s*검 체\s*:\s*(?P<specimen>[^\r\n]*)$", guard=Guard("육", r"검\s*체\s*:")),
    Rule("gross_pathologist", r"담당의사\s*:\s*(?P<attending_physician>[가-힣]+)",
         policy="anonymization", method="masking", mask="OOOO"),
    Rule("gross_findings", r"\s*◎ 육 안 소 견[^\n]*\n(?P<gross_findings>[\s\S]*?)(?=\n\s*◎ 병 리 진 단)"),
    Rule("photo_id", r"(?P<photo_id>[A-Za-z0-9]{4}-[A-Za-z0-9]{4})\s*육안사진촬영",
         policy="pseudonymization", method="fpe_alphanumeric"),
    Rule("pathologic_diagnosis", r"\s*◎ 병 리 진 단[^\n]*\n(?P<pathologic_diagnosis>[\s\S]*?)(?=\n\s*결과 입력)"),
    Rule("printer_id", r"출력자ID\s*:\s*(?P<printer_id>[0-9]{4,8})",
         policy="pseudonymization", method="fpe_numeric"),
    Rule("pgm_id", r"PGM_ID\s*:\s*(?P<pgm_id>[A-Za-z0-9]{8})",
         policy="pseudonymization", method="fpe_alphanumeric"),
    Rule("print_date", r"출력일\s*:\s*(?P<print_date>\d{4}-\d{2}-\d{2})",
         policy="pseudonymization", method="year_to_january_first"),
    Rule("pathology_id", r"병리번호\s*:\s*(?P<pathology_id>[A-Za-z0-9]{3,4}-[0-9]{4,5})",
         policy="anonymization", method="serial_number"),
    Rule("receipt_date", r"접 수 일\s*:\s*(?P<receipt_date>\d{4}-\d{2}-\d{2})",
         policy="pseudonymization", method="year_to_january_first"),
    Rule("patient_name", r"환 자 명\s*:\s*(?P<pname>[가-힣]+)",
         policy="anonymization", method="masking", mask="OOOO"),
    Rule("referring_physician", r"의뢰의사\s*:\s*(?P<ref_physician>[가-힣]+)",
         policy="anonymization", method="masking", mask="OOOO"),
    Rule("patient_id", r"등록번호\s*:\s*(?P<pid>[0-9]{8})",
         policy="pseudonymization", method="fpe_numeric"),
    Rule("referring_department", r"의 뢰 과\s*:\s*(?P<ref_department>[가-힣]+)",
         policy="anonymization", method="masking", mask="OOOOOOOO"),
    Rule("sex", r"성별/나이\s*:\s*(?P<sex>[FM])", policy="anonymization", method="masking", mask="O"),
    Rule("age", r"^\s*/\s*(?P<age>\d{1,3})\s*", policy="pseudonymization", method="age_to_5year_group"),
    Rule("ward", r"병동/병실\s*:\s*(?P<ward>[A-Z][0-9]+)\s*", policy="anonymization", method="masking", mask="OO"),
    Rule("room", r"^\s*/\s*(?P<room>\d{1,2})\s*", policy="anonymization", method="masking", mask="OO"),
    Rule("patient_type", r"\s*외래/입원:\s*(?P<patient_type>외래|입원)\s+",
         policy="anonymization", method="masking", mask="OO"),
    Rule("result_date", r"결 과 일\s*:\s*(?P<result_date>\d{4}-\d{2}-\d{2})",
         policy="pseudonymization", method="year_to_january_first"),
    Rule("result_inputter", r"결과 입력\s*:\s*(?P<result_inputter>[가-힣]+)",
         policy="anonymization", method="masking", mask="OOOO"),
    Rule("diagnosis_pathologist_1", r"병리전문의\s*:\s*(?P<diagnosis_pathologist_1>[가-힣]+)(?:/|\s|$)",
         policy="anonymization", method="masking", mask="OOOO"),
    Rule("diagnosis_pathologist_2", r"(?P<diagnosis_pathologist_2>[가-힣]+)\s*$",
         policy="anonymization", method="masking", mask="OOOO"),
)

# Workbook columns that hold the same value as an extracted field.
PATHOLOGY_TWINS = ("patient_id", "result_date", "pathology_id")


@dataclass(frozen=True)
class RuleSet:
    removals: tuple[Rule, ...]
    fields: tuple[Rule, ...]
    twins: tuple[str, ...] = ()

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(r.key for r in self.fields)

    def field(self, key: str) -> Rule:
        for r in self.fields:
            if r.key == key:
                return r
        raise KeyError(key)

    def with_policies(self, policies: dict[str, tuple[str, str | None, str | None]]) -> "RuleSet":
        """Replace each field's policy by ``policies[key] = (policy, method, mask)``.

        Fields absent from the map get ``no_apply``.  Keys naming no field are
        an error, as is an empty map.
        """
        if not policies:
            raise ValueError("empty policy set")
        unknown = set(policies) - set(self.keys)
        if unknown:
            raise ValueError(f"policies name unknown fields: {sorted(unknown)}")
        fields = []
        for r in self.fields:
            policy, method, mask = policies.get(r.key, ("no_apply", None, None))
            fields.append(replace(r, policy=policy, method=method if policy != "no_apply" else None, mask=mask))
        return replace(self, fields=tuple(fields))


def pathology_rules(institution: str, signature: str = SHIPPED_SIGNATURE) -> RuleSet:
    """The pathology report layout: five removal rules, then 25 fields.

    ``institution`` and ``signature`` name the hospital line and the
    e-signature sentence printed on each page, which differ per site.
    """
    return RuleSet(removal_rules(institution, signature), PATHOLOGY_FIELDS, PATHOLOGY_TWINS)
