-- `size` is the most characters of a text, the bits of an integer, or the digits before a decimal's point.
with rules (target_table, column_name, required, kind, size, choices) as (
    values
        ('patients', 'full_name', true, 'text', 150, null),
        ('patients', 'dob', true, 'date', null, null),
        ('patients', 'gender', true, 'text', null, ['Male', 'Female', 'Other']),
        ('patients', 'blood_type', true, 'text', null, ['A+', 'A-', 'B+', 'B-', 'AB+', 'AB-', 'O+', 'O-']),
        ('patients', 'contact_phone', false, 'text', 20, null),
        ('patients', 'contact_email', false, 'text', 150, null),
        ('patients', 'city', false, 'text', 100, null),
        ('patients', 'state', false, 'text', 50, null),
        ('admissions', 'patient_id', true, 'integer', 64, null),
        ('admissions', 'hospital_id', true, 'integer', 64, null),
        ('admissions', 'doctor_id', true, 'integer', 64, null),
        ('admissions', 'department_id', true, 'integer', 64, null),
        ('admissions', 'admission_date', true, 'date', null, null),
        ('admissions', 'discharge_date', false, 'date', null, null),
        ('admissions', 'admission_type', true, 'text', null, ['Emergency', 'Elective', 'Urgent']),
        ('admissions', 'room_number', true, 'integer', 16, null),
        ('admissions', 'medical_condition', true, 'text', 100, null),
        ('admissions', 'test_results', false, 'text', null, ['Normal', 'Abnormal', 'Inconclusive']),
        ('admissions', 'status', false, 'text', null, ['Admitted', 'Discharged', 'Critical', 'Deceased']),
        ('treatments', 'admission_id', true, 'integer', 64, null),
        ('treatments', 'treatment_name', true, 'text', 150, null),
        ('treatments', 'medication', false, 'text', 150, null),
        ('treatments', 'dosage', false, 'text', 100, null),
        ('treatments', 'treatment_date', true, 'date', null, null),
        ('treatments', 'treatment_cost', true, 'decimal', 8, null),
        ('treatments', 'outcome', true, 'text', null, ['Successful', 'Ongoing', 'Failed', 'Referred']),
        ('doctors', 'hospital_id', true, 'integer', 64, null),
        ('doctors', 'department_id', true, 'integer', 64, null),
        ('doctors', 'full_name', true, 'text', 150, null),
        ('doctors', 'specialization', true, 'text', 100, null),
        ('doctors', 'years_exp', true, 'integer', 8, null),
        ('doctors', 'contact_email', true, 'text', 150, null),
        ('doctors', 'joining_date', true, 'date', null, null),
        ('doctors', 'status', false, 'text', null, ['Active', 'On Leave', 'Resigned'])
), records as (
    select distinct intake_id, target_table, if(try(json_type(payload)) = 'OBJECT', payload, null) as object
    from intake_records
), assessed as (
    select intake_id, '*' as column_name, target_table,
           case
               when (target_table in (select target_table from rules)) is not true then 'unknown_target'
               when object is null then 'malformed'
           end as rule
    from records
    union all
    select intake_id, column_name, target_table,
           case
               when sent is null then if(required, 'required', null)
               when kind = 'integer' and not regexp_full_match(sent, '-?[0-9]+') then 'type'
               when kind = 'decimal' and not regexp_full_match(sent, '-?[0-9]+(\.[0-9][0-9]?)?') then 'type'
               when kind = 'date' and not regexp_full_match(sent, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}') then 'type'
               when kind = 'date' and try_cast(sent as date) is null then 'type'
               when kind = 'integer' and (
                   try_cast(sent as hugeint) between -(1::hugeint << (size - 1)) and (1::hugeint << (size - 1)) - 1
               ) is not true then 'range'
               when kind = 'decimal' and length(regexp_extract(sent, '^-?0*([0-9]*)', 1)) > size then 'range'
               when not list_contains(choices, sent) then 'list'
               when kind = 'text' and length(sent) > size then 'length'
           end
    from (select *, json_extract_string(object, column_name) as sent from records join rules using (target_table))
    where object is not null
)
from assessed where rule is not null
