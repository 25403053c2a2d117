-- Harmonised sector and the exchange labels folded into it.
SELECT target, unnest(labels) AS label FROM (VALUES
    ('음식료품', ['음식료·담배']),
    ('섬유의복', ['섬유·의류']),
    ('종이목재', ['종이·목재', '출판·매체복제']),
    ('의약품', ['제약']),
    ('비금속광물', ['비금속']),
    ('철강금속', ['금속']),
    ('기계', ['기계·장비']),
    ('전기전자', ['일반전기전자', '통신장비', '정보기기', '반도체', 'IT부품']),
    ('의료정밀', ['의료·정밀기기']),
    ('운수장비', ['운송장비·부품']),
    ('기타제조업', ['기타제조']),
    ('전기가스업', ['전기·가스·수도']),
    ('건설업', ['건설']),
    ('유통업', ['유통']),
    ('서비스업', ['숙박·음식', '기타서비스', '오락·문화', '방송서비스', '인터넷', '디지털컨텐츠',
                  '소프트웨어', '컴퓨터서비스']),
    ('운수창고업', ['운송']),
    ('기타금융', ['금융']),
    ('통신업', ['통신서비스'])
) AS sectors(target, labels)
