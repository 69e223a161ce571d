SELECT * FROM admission_stays
WHERE starts_with(DIAG_PRINC, 'J09') OR starts_with(DIAG_PRINC, 'J10') OR starts_with(DIAG_PRINC, 'J11')
   OR starts_with(DIAG_PRINC, 'J12') OR starts_with(DIAG_PRINC, 'J13') OR starts_with(DIAG_PRINC, 'J14')
   OR starts_with(DIAG_PRINC, 'J15') OR starts_with(DIAG_PRINC, 'J16') OR starts_with(DIAG_PRINC, 'J17')
   OR starts_with(DIAG_PRINC, 'J18')
