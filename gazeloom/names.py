"""Column names and labels shared by all jobs."""

RECORDING = ("participant", "recording")
SAMPLE = ("file_name", "row_in_file")
EYES = ("right", "left")

TEST_COHORT = "Test group experiment"
CONTROL_COHORT = "Control group experiment"

FIXATION = "Fixation"
SACCADE = "Saccade"

# Each class's index is its numeric code.
DURATION_CLASSES = ("short", "medium", "long")

PUPIL_FEATURES = (
    "mean_diff_right",
    "mean_diff_left",
    "max_diff_right",
    "max_diff_left",
    "std_diff_right",
    "std_diff_left",
)
FIXATION_FEATURES = (
    "mean_duration",
    "mean_short",
    "mean_medium",
    "mean_long",
    "std_duration",
    "std_short",
    "std_medium",
    "std_long",
)
FEATURES = (*PUPIL_FEATURES, *FIXATION_FEATURES, "saccade_count")

SCORES = ("score_original", "score_extended")
