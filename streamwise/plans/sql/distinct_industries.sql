-- Distinct industries of the listed companies.
SELECT DISTINCT industry FROM companies
