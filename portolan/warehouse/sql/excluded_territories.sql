-- ISO codes of the minor territories.
SELECT unnest(string_split(
    'AIA ANT ATA BVT IOT CXR CCK COK FLK ATF HMD '
    || 'VAT MYT MSR NIU NFK PCN SHN SPM SGS TKL UMI WLF ESH',
    ' '
)) AS iso
