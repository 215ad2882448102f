-- The fifteen raw analysis columns of each cohort row, age renamed.
WITH
-- include: cohort_rows
SELECT referral_record, index_record, employment_id, IndicesOfDeprivationDecile,
       PrimaryPresentingComplaint, Recovery_Flag, EmployStatus, JSAInd, UCInd, BenefitRecInd,
       SSPInd, SelfEmployInd, WeekHoursWorked, six_week_wait, CareContact_Count,
       Age_RP_StartDate AS age, Gender, EthnicCategory
FROM enriched
