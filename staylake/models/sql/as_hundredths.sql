-- The quotient of a list's two numbers, rounded half away from zero in integer arithmetic.
sign(($1)[1])
    * ((2 * abs((($1)[1] * 100)::HUGEINT) + ($1)[2]::HUGEINT) // nullif(2 * ($1)[2]::HUGEINT, 0))::BIGINT
    * 0.01
