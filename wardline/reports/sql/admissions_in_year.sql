select * from admissions where year(admission_date) = 2023
