"""Timesheet string constants: the values that rules match and the remarks they write."""

# Cell values treated as null. Matching is exact and case-sensitive, with no trimming.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Billing statuses, the employment type with a daily limit, and the administrative work profile.
BILLABLE = "Billable"
NON_BILLABLE = "Non Billable"
PART_TIME = "Part Time"
ADMIN_PROFILE = "Administrative Profile"

# Work categories.
STUDENT_SESSION = "Student Session"
STUDENT_TASK = "Student Task"
CHAT = "Whatsapp Communication"
ADMIN_TASK = "Administrative Task"
NO_SHOW = "No Show"
CATEGORIES = (STUDENT_SESSION, STUDENT_TASK, CHAT, ADMIN_TASK, NO_SHOW)

# Keywords matched as substrings, ignoring ASCII case and word boundaries.
OFFICE_WORK_WORDS = ("additional hour",)
ADMIN_WORDS = ("administrative",)
ADMIN_PROFILE_WORDS = ("administrative profile",)
TIMESHEET_WORDS = ("timesheet",)
NO_SHOW_WORDS = ("no show", "ns1", "ns2", "ns3", "ns 1", "ns 2", "ns 3")
NO_RESPONSE_WORDS = ("no response",)
STUDENT_ID_WORDS = ("ps2", "ps3", "ps4", "ps5")
DUMMY_WORDS = ("(date)",)
SESSION_WORDS = ("1:1", "1 to 1", "1-1", "1 on 1", "session")
TASK_WORDS = ("student task",)
COMMUNICATION_WORDS = ("student comm",)
REPORT_WORDS = ("report",)
CHAT_WORDS = ("whatsapp",)

# Special labels matched against the full string, ignoring ASCII case.
MISSED_MEETING_LABEL = "missed meeting"
TASK_LABEL = "student task"
REPORT_LABEL = "mpr"

# Audit remarks, in descending order of priority.
LONG_LABEL_REMARK = "Please adjust the entry label as per SOP"
MISSED_MEETING_REMARK = "Rectify the entry label as per SOP"
REPORT_OUTSIDE_ADMIN_REMARK = "Reporting needs to be in Admin Profile"
TASK_IN_ADMIN_REMARK = "Student task booked in admin profile. Please rectify"
NO_RESPONSE_REMARK = "Rectify the minutes entered for no response"
STUDENT_TOTAL_REMARK = "Rectify the total time entered for this student"
LONG_NO_SHOW_REMARK = "No show > {minutes} min - Disapproved for payment"
BLANK_ENTRY_REMARK = "Blank entry - Please delete"
DUMMY_ENTRY_REMARK = "Dummy entry - Disapproved for payment"
OTHER_MONTH_REMARK = "Task pertaining to previous or next month will not be paid"
AM_PM_REMARK = "Please rectify the AM/PM Error"

# Head office remark for a part-time mentor who exceeds the daily limit.
LONG_DAY_REMARK = "Part Time Mentor spent more than {hours:g} hours on the students on this day. Please review"
