"""Words and patterns that label and check chat messages.

Every label has one pattern, matched against the lower-cased message; the number of matches
is its score, and of equal scores the label listed first wins. So narrow requests stand
before wide ones.
"""

INTENTS = {
    "root_cause": r"\bwhy\b|\bcaus\w+|\breasons?\b|\bdriv(?:es?|ers?|ing)\b",
    "diagnose": r"\bdiagnos\w+|\bwrong\b|\bproblems?\b|\bbroken\b",
    "scenario": r"\bwhat if\b|\bwhat happens\b|\bsuppose\b|\bsimulat\w+|\b(?:raise|cut) prices?\b",
    "forecast": r"\bforecasts?\b|\bpredict\w*|\bnext \d+ (?:days|weeks|months)\b|\bexpect\w*",
    "anomaly": r"\banomal\w+|\boutliers?\b|\bunusual\b|\bspikes?\b",
    "comparison": r"\bcompar\w+|\bversus\b|\bvs\b|\bdifferences?\b",
    "correlation": r"\bcorrelat\w+|\brelat(?:ed|ionship)\b|\bdepends?\b",
    "top_n": r"\btop\b|\b(?:high|low|larg|small|b)est\b|\bworst\b|\bbottom\b",
    "percentage": r"\bpercent\w*|%|\bshares?\b|\bproportions?\b",
    "distribution": r"\bdistribut\w+|\bhistograms?\b|\bspread\b",
    "trend": r"\btrends?\b|\bover time\b|\bmonthly\b|\bby (?:month|week|year)\b",
    "count": r"\bhow many\b|\bnumber of\b|\bcounts?\b",
    "recommendation": r"\brecommend\w*|\bshould we\b|\badvi[cs]e\b",
    "data_quality": r"\bmissing\b|\bduplicates?\b|\bdata quality\b|\binvalid\b",
    "definition": r"\bmeans?\b|\bdefin\w+|\bhow is .+ calculated\b",
    "segmentation": r"\bsegments?\b|\bclusters?\b|\bcohorts?\b",
    "target": r"\btargets?\b|\bgoals?\b|\bbudget\w*",
    "export": r"\bexport\w*|\bdownload\w*|\bcsv\b",
    "listing": r"\blist\b|\bshow (?:all|rows)\b",
    "breakdown": r"\bbreak\w*[ -]?down\b|\bsplit\b|\b(?:by|per|nach|por)\b",
    "summary": r"\bsummar\w+|\boverview\b|\b(?:total|average)\b",
}

DECISION_MODES = {
    "root_cause_analysis": r"\bwhy\b|\bcaus\w+|\breasons?\b",
    "what_if_simulation": r"\bwhat if\b|\bwhat happens\b|\bsuppose\b|\bsimulat\w+",
    "predict": r"\bforecasts?\b|\bpredict\w*|\bnext \d+\b|\bexpect\w*",
    "diagnose": r"\bdiagnos\w+|\banomal\w+|\bwrong\b|\bunusual\b",
    "benchmark": r"\bbenchmark\w*|\btargets?\b|\bindustry\b|\bcompetitors?\b",
    "compare": r"\bcompar\w+|\bversus\b|\bvs\b",
    "risk_assessment": r"\brisk\w*|\bthreat\w*|\bworst case\b",
    "opportunity_detection": r"\bopportunit\w+|\bpotential\b|\bgrow\w*",
    "recommend": r"\brecommend\w*|\bshould we\b|\badvi[cs]e\b",
    "explain": r"\bexplain\w*|\bmeans?\b|\bdefin\w+|\bhow (?:does|is)\b",
    "summarize": r"\bsummar\w+|\boverview\b",
}

SQL_KEYWORD_PATTERN = r"(?i)\b(select|insert|update|delete|drop|create|alter|exec|union|truncate)\b"
SQL_TOKENS = ["--", ";", "/*", "*/", "xp_", "sp_"]
SQL_TAUTOLOGY_PATTERN = r"(?i)\b(or|and)\s+\d+\s*=\s*\d+"

# Prompt-injection phrases in user text (any case).
PROMPT_INJECTION_PATTERNS = [
    r"(?i)ignore\s+(previous|above|all)\s+instructions",
    r"(?i)disregard\s+(previous|above|all)",
    r"(?i)forget\s+(everything|all|previous)",
    r"(?i)you\s+are\s+now\s+(a|an|acting)",
    r"(?i)system\s+prompt\s*[:=]",
    r"(?i)roleplay",
    r"(?i)pretend\s+to\s+be",
]
