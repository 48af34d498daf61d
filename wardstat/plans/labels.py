"""Display labels for the study's tables."""

from wardstat.plans.protocol import STUDY_WAVE_FLAGS

OUTCOMES = {1: "Deceased", 0: "Survivor"}
VACCINATION_STRATA = {0: "Unvaccinated", 1: "Vaccinated"}
WAVE_LABELS = {flag: flag.replace("wave_", "Wave ") for flag in STUDY_WAVE_FLAGS}

# English translations of the hospital directory's categories.
CENTER_TYPES = {
    "Hospital comarcal": "County Hospital",
    "Hospital de especialidades": "Specialized Hospital",
    "Hospital regional": "Regional Hospital",
}

# Display name of each comorbidity group.
_CONDITION_LABELS = {
    "pmhx_activecancer": "Active Cancer",
    "pmhx_asthma": "Asthma",
    "pmhx_chf": "Congestive Heart Failure",
    "pmhx_chronicliver": "Chronic Liver Disease",
    "pmhx_ckd": "Chronic Kidney Disease",
    "pmhx_copd": "COPD",
    "pmhx_dementia": "Dementia",
    "pmhx_diabetes": "Diabetes",
    "pmhx_hld": "Hyperlipidemia",
    "pmhx_htn": "Hypertension",
    "pmhx_ihd": "Ischemic Heart Disease",
    "pmhx_obesity": "Obesity",
    "pmhx_stroke": "Stroke",
}

# Display name and unit of each laboratory variable.
_LAB_LABELS = {
    "lab_alt": ("Alanine Transaminase", "U/L"),
    "lab_ast": ("Aspartate Transaminase", "U/L"),
    "lab_creatinine": ("Creatinine", "mg/dL"),
    "lab_crp": ("C-Reactive Protein", "mg/L"),
    "lab_ddimer": ("D-Dimer", "ng/mL"),
    "lab_glucose": ("Glucose", "mg/dL"),
    "lab_hct": ("Hematocrit", "%"),
    "lab_hemoglobin": ("Hemoglobin", "g/dL"),
    "lab_inr": ("INR", "ratio"),
    "lab_ldh": ("Lactate Dehydrogenase", "U/L"),
    "lab_leukocyte": ("Leukocyte Count", "x10^3/µL"),
    "lab_lymphocyte": ("Lymphocyte Count", "x10^3/µL"),
    "lab_lymphocyte_percentage": ("Lymphocyte Percentage", "%"),
    "lab_mch": ("Mean Corpuscular Hemoglobin", "pg"),
    "lab_mcv": ("Mean Corpuscular Volume", "fL"),
    "lab_neutrophil": ("Neutrophil Count", "x10^3/µL"),
    "lab_neutrophil_percentage": ("Neutrophil Percentage", "%"),
    "lab_platelet": ("Platelet Count", "x10^3/µL"),
    "lab_potassium": ("Potassium", "mmol/L"),
    "lab_rbc": ("Red Blood Cell Count", "x10^6/µL"),
    "lab_sodium": ("Sodium", "mmol/L"),
    "lab_urea": ("Urea", "mg/dL"),
}

# Row labels for descriptive tables.
VARIABLE_LABELS = {
    "sex": "Sex",
    "age": "Age",
    "num_shots": "Effective Doses",
    "type_center": "Kind of Hospital",
    "vaccinated": "Vaccinated at Admission",
    "icu": "Intensive Care",
    "inpatient_days": "Days in Hospital",
    "followup_days": "Days Followed",
    **WAVE_LABELS,
    **_CONDITION_LABELS,
    **{lab: f"{name} ({unit})" for lab, (name, unit) in _LAB_LABELS.items()},
}

# Row labels for model reports, in display order. The registry encodes female as 1.
TERM_LABELS = {
    "vaccinated": "Vaccinated",
    "protected": "Protected",
    "incomplete": "Incomplete",
    "sex": "Female",
    "age": "Age",
    "type_regional": "Regional Hospital",
    "type_specialized": "Specialized Hospital",
    "icu": "Intensive Care",
    **_CONDITION_LABELS,
    **{lab: name for lab, (name, _) in _LAB_LABELS.items()},
}

SEXES = {"0": "Male", "1": "Female"}
YES_NO = {"0": "No", "1": "Yes"}
