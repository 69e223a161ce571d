SELECT * FROM admission_acts WHERE starts_with(SP_CIDPRI, 'J10') OR starts_with(SP_CIDPRI, 'J11')
